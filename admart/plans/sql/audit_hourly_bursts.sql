WITH counts AS (
    SELECT publisher_id, country_code, device_type, browser,
        date_trunc('hour', event_timestamp) AS bucket_start, count(*) AS events
    FROM stage_events_full
    GROUP BY ALL
), span AS (
    SELECT min(bucket_start) AS lo, max(bucket_start) AS hi FROM counts
), grid AS (
    SELECT s.publisher_id, s.country_code, s.device_type, s.browser, g.h AS bucket_start
    FROM (SELECT DISTINCT publisher_id, country_code, device_type, browser FROM counts) AS s,
        span, generate_series(span.lo, span.hi, INTERVAL 1 HOUR) AS g(h)
), filled AS (
    SELECT g.*, COALESCE(c.events, 0) AS events
    FROM grid AS g LEFT JOIN counts AS c
        ON g.publisher_id IS NOT DISTINCT FROM c.publisher_id
        AND g.country_code IS NOT DISTINCT FROM c.country_code
        AND g.device_type IS NOT DISTINCT FROM c.device_type
        AND g.browser IS NOT DISTINCT FROM c.browser
        AND g.bucket_start = c.bucket_start
), med AS (
    SELECT publisher_id, country_code, device_type, browser, CAST(median(events) AS DOUBLE) AS median_events
    FROM filled GROUP BY ALL
)
SELECT c.publisher_id, c.country_code, c.device_type, c.browser, c.bucket_start,
    CAST(c.events AS BIGINT) AS events, m.median_events
FROM counts AS c JOIN med AS m
    ON c.publisher_id IS NOT DISTINCT FROM m.publisher_id
    AND c.country_code IS NOT DISTINCT FROM m.country_code
    AND c.device_type IS NOT DISTINCT FROM m.device_type
    AND c.browser IS NOT DISTINCT FROM m.browser
WHERE c.events >= 20 AND c.events > 5 * m.median_events
