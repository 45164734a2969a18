WITH versions AS (
    SELECT ad_unit_id, created_at, is_active FROM (
        SELECT *, row_number() OVER (PARTITION BY ad_unit_id, created_at ORDER BY publisher_id DESC NULLS LAST,
            ad_unit_name DESC NULLS LAST, ad_format DESC NULLS LAST, ad_size DESC NULLS LAST,
            placement_type DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
        FROM ad_units
    ) WHERE rn = 1
), units AS (
    SELECT ad_unit_id, min(created_at) AS first_created_at,
        (SELECT min(v.created_at) FROM versions AS v WHERE v.ad_unit_id = u.ad_unit_id AND NOT EXISTS (
            SELECT 1 FROM versions AS w
            WHERE w.ad_unit_id = v.ad_unit_id AND w.created_at >= v.created_at AND w.is_active IS DISTINCT FROM 0
        )) AS inactive_since
    FROM versions AS u GROUP BY ad_unit_id
), traffic AS (
    SELECT e.ad_unit_id, e.event_date, e.event_timestamp, v.is_active
    FROM stage_events_full AS e ASOF LEFT JOIN versions AS v
        ON e.ad_unit_id = v.ad_unit_id AND e.event_timestamp >= v.created_at
)
SELECT u.ad_unit_id, u.first_created_at, u.inactive_since,
    min(t.event_date) AS first_event_date, max(t.event_date) AS last_event_date,
    count(t.event_date) AS events,
    count(*) FILTER (t.event_timestamp < u.first_created_at) AS events_before_creation,
    count(*) FILTER (t.is_active = 0) AS events_while_inactive
FROM units AS u LEFT JOIN traffic AS t ON t.ad_unit_id = u.ad_unit_id
GROUP BY ALL
