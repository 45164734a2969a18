WITH history AS (
WITH versions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY publisher_id, updated_at
            ORDER BY publisher_name DESC NULLS LAST, publisher_category DESC NULLS LAST,
                primary_domain DESC NULLS LAST, account_manager DESC NULLS LAST,
                country DESC NULLS LAST, created_at DESC NULLS LAST
        ) AS rn
        FROM publishers
    ) WHERE rn = 1
)
SELECT publisher_id, publisher_name,
    CASE WHEN publisher_category = 'mobile_gaming' THEN 'mobile gaming' ELSE publisher_category END
        AS publisher_category,
    lower(primary_domain) AS primary_domain,
    upper(country) AS country_code,
    updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY publisher_id ORDER BY updated_at) AS valid_to,
    lead(updated_at) OVER (PARTITION BY publisher_id ORDER BY updated_at) IS NULL AS is_current
FROM versions
)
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
    FROM stage_events_full AS e
    LEFT JOIN history AS p ON e.publisher_id = p.publisher_id AND e.event_timestamp >= p.valid_from
        AND (p.valid_to IS NULL OR e.event_timestamp < p.valid_to)
    GROUP BY ALL
) AS grouped
