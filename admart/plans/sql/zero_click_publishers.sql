WITH per AS (
    SELECT publisher_id,
        CAST(count(*) FILTER (WHERE event_type = 'impression') AS BIGINT) AS impressions,
        CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks,
        CAST(count(*) AS BIGINT) AS ad_requests
    FROM stage_events_full
    GROUP BY publisher_id
)
SELECT per.publisher_id, p.publisher_name, per.impressions, per.ad_requests
FROM per LEFT JOIN dim_publishers AS p ON per.publisher_id = p.publisher_id
WHERE per.impressions >= 1 AND per.clicks = 0
