WITH d AS (
    SELECT CAST(event_timestamp AS DATE) AS event_date,
        date_diff('day', CAST(event_timestamp AS DATE), CAST(_loaded_at AS DATE)) AS delay,
        CAST(epoch_us(_loaded_at) - epoch_us(event_timestamp) AS DOUBLE) / 3600000000.0 AS delay_hours
    FROM ad_events
)
SELECT event_date,
    CAST(count(*) AS BIGINT) AS copies,
    CAST(count(*) FILTER (WHERE delay <= 0) AS BIGINT) AS same_day,
    CAST(count(*) FILTER (WHERE delay BETWEEN 1 AND 10) AS BIGINT) AS within_lookback,
    CAST(count(*) FILTER (WHERE delay > 10) AS BIGINT) AS after_lookback,
    max(delay_hours) AS max_delay_hours,
    CAST(count(*) FILTER (WHERE delay > 10) AS DOUBLE) / count(*) AS share_after_lookback
FROM d
GROUP BY event_date
