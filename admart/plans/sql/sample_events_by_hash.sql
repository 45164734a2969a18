SELECT * EXCLUDE (h), CAST(row_number() OVER (ORDER BY h, event_id) AS INTEGER) AS sample_rank
FROM (
    SELECT *, md5('42' || event_id) AS h FROM stage_events_full
    ORDER BY h, event_id
    LIMIT 2000
)
