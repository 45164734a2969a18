SELECT 'audit_redeliveries' AS check_name, CAST(count(*) AS BIGINT) AS findings FROM (
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY _loaded_at DESC NULLS LAST, event_type DESC NULLS LAST,
            event_timestamp DESC NULLS LAST, publisher_id DESC NULLS LAST,
            site_domain DESC NULLS LAST, ad_unit_id DESC NULLS LAST,
            campaign_id DESC NULLS LAST, advertiser_id DESC NULLS LAST,
            device_type DESC NULLS LAST, country_code DESC NULLS LAST,
            browser DESC NULLS LAST, revenue_usd DESC NULLS LAST,
            bid_floor_usd DESC NULLS LAST, is_filled DESC NULLS LAST
    ) AS rn
    FROM ad_events
), per AS (
    SELECT event_id,
        CAST(count(*) AS BIGINT) AS copies,
        CAST(count(DISTINCT _loaded_at) AS BIGINT) AS load_times,
        CAST(sum(revenue_usd) AS DECIMAL(38, 6)) AS total_revenue_usd,
        max(CASE WHEN rn = 1 THEN revenue_usd END) AS newest_revenue_usd
    FROM ranked
    GROUP BY event_id
    HAVING count(*) > 1
)
SELECT *, CAST(total_revenue_usd - newest_revenue_usd AS DECIMAL(38, 6)) AS overstated_usd FROM per
) AS audit_redeliveries_rows
UNION ALL
SELECT 'audit_case_variants' AS check_name, CAST(count(*) AS BIGINT) AS findings FROM (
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
) AS audit_case_variants_rows
UNION ALL
SELECT 'audit_future_events' AS check_name, CAST(count(*) AS BIGINT) AS findings FROM (
SELECT event_id, event_timestamp, _loaded_at, publisher_id,
    CAST(epoch_us(event_timestamp) - epoch_us(TIMESTAMP '2026-03-31 18:00:00') AS DOUBLE) / 3600000000.0
        AS hours_ahead
FROM ad_events
WHERE event_timestamp > TIMESTAMP '2026-03-31 18:00:00'
) AS audit_future_events_rows
UNION ALL
SELECT 'audit_negative_revenue' AS check_name, CAST(count(*) AS BIGINT) AS findings FROM (
SELECT publisher_id,
    CAST(count(*) FILTER (WHERE revenue_usd < 0) AS BIGINT) AS negative_events,
    CAST(COALESCE(sum(revenue_usd) FILTER (WHERE revenue_usd > 0), 0) AS DECIMAL(38, 6)) AS gross_revenue_usd,
    CAST(COALESCE(sum(revenue_usd) FILTER (WHERE revenue_usd < 0), 0) AS DECIMAL(38, 6)) AS negative_revenue_usd,
    CAST(COALESCE(sum(revenue_usd), 0) AS DECIMAL(38, 6)) AS net_revenue_usd
FROM stage_events_full
GROUP BY publisher_id
HAVING count(*) FILTER (WHERE revenue_usd < 0) > 0
) AS audit_negative_revenue_rows
UNION ALL
SELECT 'audit_orphan_campaigns' AS check_name, CAST(count(*) AS BIGINT) AS findings FROM (
SELECT e.event_id, e.event_date, e.publisher_id, e.campaign_id, e.advertiser_id, e.revenue_usd
FROM stage_events_full AS e
WHERE e.campaign_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM stage_campaigns AS c WHERE c.campaign_id = e.campaign_id)
) AS audit_orphan_campaigns_rows
UNION ALL
SELECT 'audit_traffic_bursts' AS check_name, CAST(count(*) AS BIGINT) AS findings FROM (
WITH counts AS (
    SELECT publisher_id, country_code, device_type, browser, event_date AS bucket_date, count(*) AS events
    FROM stage_events_full
    GROUP BY ALL
), span AS (
    SELECT min(event_date) AS lo, max(event_date) AS hi FROM stage_events_full
), grid AS (
    SELECT s.publisher_id, s.country_code, s.device_type, s.browser, CAST(d AS DATE) AS bucket_date
    FROM (SELECT DISTINCT publisher_id, country_code, device_type, browser FROM counts) AS s,
        span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(d)
), filled AS (
    SELECT g.*, COALESCE(c.events, 0) AS events
    FROM grid AS g LEFT JOIN counts AS c
        ON g.publisher_id IS NOT DISTINCT FROM c.publisher_id
        AND g.country_code IS NOT DISTINCT FROM c.country_code
        AND g.device_type IS NOT DISTINCT FROM c.device_type
        AND g.browser IS NOT DISTINCT FROM c.browser
        AND g.bucket_date = c.bucket_date
), med AS (
    SELECT publisher_id, country_code, device_type, browser, CAST(median(events) AS DOUBLE) AS median_events
    FROM filled GROUP BY ALL
)
SELECT c.publisher_id, c.country_code, c.device_type, c.browser, c.bucket_date,
    CAST(c.events AS BIGINT) AS events, m.median_events
FROM counts AS c JOIN med AS m
    ON c.publisher_id IS NOT DISTINCT FROM m.publisher_id
    AND c.country_code IS NOT DISTINCT FROM m.country_code
    AND c.device_type IS NOT DISTINCT FROM m.device_type
    AND c.browser IS NOT DISTINCT FROM m.browser
WHERE c.events >= 20 AND c.events > 5 * m.median_events
) AS audit_traffic_bursts_rows
UNION ALL
SELECT 'audit_ad_unit_owner' AS check_name, CAST(count(*) AS BIGINT) AS findings FROM (
SELECT e.event_id, e.event_date, e.publisher_id, e.ad_unit_id, u.publisher_id AS owner_publisher_id
FROM stage_events_full AS e
JOIN stage_ad_units AS u ON e.ad_unit_id = u.ad_unit_id
WHERE u.publisher_id <> e.publisher_id
) AS audit_ad_unit_owner_rows
UNION ALL
SELECT 'audit_domain_mismatch' AS check_name, CAST(count(*) AS BIGINT) AS findings FROM (
SELECT e.event_id, e.event_date, e.publisher_id, e.site_domain, p.primary_domain
FROM stage_events_full AS e
JOIN dim_publishers AS p ON e.publisher_id = p.publisher_id
WHERE e.site_domain IS NOT NULL AND p.primary_domain IS NOT NULL
    AND lower(e.site_domain) <> p.primary_domain
) AS audit_domain_mismatch_rows
UNION ALL
SELECT 'audit_advertiser_mismatch' AS check_name, CAST(count(*) AS BIGINT) AS findings FROM (
SELECT e.event_id, e.event_date, e.campaign_id, e.advertiser_id, c.advertiser_id AS campaign_advertiser_id
FROM stage_events_full AS e
JOIN stage_campaigns AS c ON e.campaign_id = c.campaign_id
WHERE e.advertiser_id IS NOT NULL AND e.advertiser_id <> c.advertiser_id
) AS audit_advertiser_mismatch_rows
UNION ALL
SELECT 'audit_out_of_flight' AS check_name, CAST(count(*) AS BIGINT) AS findings FROM (
SELECT e.event_id, e.event_date, e.campaign_id, c.campaign_start_date, c.campaign_end_date,
    CAST(least(abs(date_diff('day', c.campaign_start_date, e.event_date)),
        abs(date_diff('day', c.campaign_end_date, e.event_date))) AS INTEGER) AS days_outside
FROM stage_events_full AS e
JOIN stage_campaigns AS c ON e.campaign_id = c.campaign_id
WHERE e.event_date < c.campaign_start_date OR e.event_date > c.campaign_end_date
) AS audit_out_of_flight_rows
UNION ALL
SELECT 'audit_off_target' AS check_name, CAST(count(*) AS BIGINT) AS findings FROM (
WITH flagged AS (
    SELECT e.event_id, e.event_date, e.campaign_id, e.device_type, e.country_code,
        COALESCE(e.device_type IS NOT NULL AND d.targeting_device_types IS NOT NULL
            AND len(d.targeting_device_types) > 0
            AND NOT list_contains(list_transform(d.targeting_device_types, lambda x: lower(x)), lower(e.device_type)),
            false) AS off_device,
        COALESCE(e.country_code IS NOT NULL AND d.targeting_countries IS NOT NULL
            AND len(d.targeting_countries) > 0
            AND NOT list_contains(list_transform(d.targeting_countries, lambda x: lower(x)), lower(e.country_code)),
            false) AS off_country
    FROM stage_events_full AS e
    JOIN (
        SELECT campaign_id,
            CASE WHEN targeting_device_types IS NULL THEN NULL ELSE list_filter(
                list_transform(string_split(targeting_device_types, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') END
                AS targeting_device_types,
            CASE WHEN targeting_countries IS NULL THEN NULL ELSE list_filter(
                list_transform(string_split(targeting_countries, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') END
                AS targeting_countries
        FROM stage_campaigns
    ) AS d ON e.campaign_id = d.campaign_id
)
SELECT * FROM flagged WHERE off_device OR off_country
) AS audit_off_target_rows
UNION ALL
SELECT 'audit_inactive_units' AS check_name, CAST(count(*) AS BIGINT) AS findings FROM (
SELECT e.event_id, e.event_date, e.publisher_id, e.ad_unit_id
FROM stage_events_full AS e
WHERE e.ad_unit_id IN (SELECT ad_unit_id FROM stage_ad_units WHERE is_active = 0)
) AS audit_inactive_units_rows
UNION ALL
SELECT 'check_relationships' AS check_name, CAST(count(*) AS BIGINT) AS findings FROM (
SELECT publisher_id, CAST(count(*) AS BIGINT) AS events, min(event_date) AS first_date,
    max(event_date) AS last_date
FROM stage_events_full AS e
WHERE publisher_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_publishers AS p WHERE p.publisher_id = e.publisher_id)
GROUP BY publisher_id
) AS check_relationships_rows
