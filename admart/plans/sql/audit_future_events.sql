SELECT event_id, event_timestamp, _loaded_at, publisher_id,
    CAST(epoch_us(event_timestamp) - epoch_us(TIMESTAMP '2026-03-31 18:00:00') AS DOUBLE) / 3600000000.0
        AS hours_ahead
FROM ad_events
WHERE event_timestamp > TIMESTAMP '2026-03-31 18:00:00'
