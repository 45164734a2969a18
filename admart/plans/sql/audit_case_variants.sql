WITH long AS (
    SELECT 'event_type' AS column_name, event_type AS value FROM ad_events
    UNION ALL SELECT 'site_domain', site_domain FROM ad_events
    UNION ALL SELECT 'device_type', device_type FROM ad_events
    UNION ALL SELECT 'country_code', country_code FROM ad_events
    UNION ALL SELECT 'browser', browser FROM ad_events
), spellings AS (
    SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY column_name, value
)
SELECT column_name, lower(value) AS folded_value, list_sort(list(value)) AS variants,
    CAST(sum(n) AS BIGINT) AS rows
FROM spellings
GROUP BY column_name, lower(value)
HAVING count(*) >= 2
