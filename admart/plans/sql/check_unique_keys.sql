WITH ordered AS (
    SELECT *, CAST(event_timestamp AS DATE) AS d,
        row_number() OVER (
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
    WHERE _loaded_at <= TIMESTAMP '2026-03-25 18:00:00'
        AND CAST(event_timestamp AS DATE) >= DATE '2026-03-01'
), run1 AS (
    SELECT * FROM ordered
    WHERE rn = 1 AND event_timestamp <= TIMESTAMP '2026-03-25 18:00:00'
        AND NOT (d BETWEEN DATE '2026-03-21' AND DATE '2026-03-31')
), ordered2 AS (
    SELECT *, CAST(event_timestamp AS DATE) AS d,
        row_number() OVER (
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
    WHERE _loaded_at <= TIMESTAMP '2026-03-31 18:00:00'
        AND CAST(event_timestamp AS DATE) BETWEEN DATE '2026-03-21' AND DATE '2026-03-31'
), run2 AS (
    SELECT * FROM ordered2 WHERE rn = 1 AND event_timestamp <= TIMESTAMP '2026-03-31 18:00:00'
), kept AS (
    SELECT * FROM run1 UNION ALL SELECT * FROM run2
), inc_events AS (
SELECT event_timestamp, d AS event_date, CAST(date_trunc('month', d) AS DATE) AS event_month, event_id,
    lower(event_type) AS event_type, publisher_id, site_domain, ad_unit_id,
    NULLIF(campaign_id, 0) AS campaign_id, NULLIF(advertiser_id, 0) AS advertiser_id, device_type,
    lower(country_code) AS country_code, browser, CAST(COALESCE(is_filled, 0) AS BIGINT) AS is_filled,
    revenue_usd, bid_floor_usd
FROM kept
),
inc_fact AS (
SELECT
    md5(concat(
        COALESCE(CAST(date AS VARCHAR), '1970-01-01'), publisher_name, ad_unit_id, site_domain,
        device_type, browser, COALESCE(CAST(campaign_id AS VARCHAR), '0'),
        COALESCE(CAST(advertiser_id AS VARCHAR), '0'), country_code
    )) AS unique_key,
    *
FROM (
    SELECT
        e.event_date AS date,
        e.event_month AS month,
        COALESCE(e.site_domain, 'unknown') AS site_domain,
        COALESCE(e.ad_unit_id, 'unknown') AS ad_unit_id,
        e.campaign_id,
        e.advertiser_id,
        COALESCE(e.device_type, 'unknown') AS device_type,
        COALESCE(e.country_code, 'unknown') AS country_code,
        COALESCE(e.browser, 'unknown') AS browser,
        COALESCE(p.publisher_name, 'unknown') AS publisher_name,
        p.publisher_category,
        CAST(count(*) AS BIGINT) AS ad_requests,
        CAST(COALESCE(sum(e.is_filled), 0) AS BIGINT) AS total_filled_impressions,
        CAST(count(*) FILTER (WHERE e.event_type = 'impression') AS BIGINT) AS impressions,
        CAST(count(*) FILTER (WHERE e.event_type = 'viewable_impression') AS BIGINT)
            AS viewable_impressions,
        CAST(count(*) FILTER (WHERE e.event_type = 'click') AS BIGINT) AS clicks,
        CAST(sum(e.revenue_usd) AS DECIMAL(38, 6)) AS total_revenue_usd,
        CAST(sum(e.bid_floor_usd) AS DECIMAL(38, 6)) AS total_bid_floor_usd
    FROM inc_events AS e
    LEFT JOIN dim_publishers AS p ON e.publisher_id = p.publisher_id
    GROUP BY ALL
) AS grouped
)
SELECT 'stg_ad_events' AS model, 'event_id' AS column_name, CAST(event_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM inc_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_ad_events_daily' AS model, 'unique_key' AS column_name, CAST(unique_key AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM inc_fact WHERE unique_key IS NOT NULL GROUP BY unique_key HAVING count(*) > 1
UNION ALL
SELECT 'stg_publishers' AS model, 'publisher_id' AS column_name, CAST(publisher_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM stage_publishers WHERE publisher_id IS NOT NULL GROUP BY publisher_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_publishers' AS model, 'publisher_id' AS column_name, CAST(publisher_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_publishers WHERE publisher_id IS NOT NULL GROUP BY publisher_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_campaigns' AS model, 'campaign_id' AS column_name, CAST(campaign_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM stage_campaigns WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_ad_units' AS model, 'ad_unit_id' AS column_name, CAST(ad_unit_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM stage_ad_units WHERE ad_unit_id IS NOT NULL GROUP BY ad_unit_id HAVING count(*) > 1
