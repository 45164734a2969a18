SELECT publisher_id, CAST(count(*) AS BIGINT) AS events, min(event_date) AS first_date,
    max(event_date) AS last_date
FROM stage_events_full AS e
WHERE publisher_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_publishers AS p WHERE p.publisher_id = e.publisher_id)
GROUP BY publisher_id
