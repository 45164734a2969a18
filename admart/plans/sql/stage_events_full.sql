SELECT
    event_timestamp,
    CAST(event_timestamp AS DATE) AS event_date,
    CAST(date_trunc('month', CAST(event_timestamp AS DATE)) AS DATE) AS event_month,
    event_id,
    lower(event_type) AS event_type,
    publisher_id,
    site_domain,
    ad_unit_id,
    NULLIF(campaign_id, 0) AS campaign_id,
    NULLIF(advertiser_id, 0) AS advertiser_id,
    device_type,
    lower(country_code) AS country_code,
    browser,
    CAST(COALESCE(is_filled, 0) AS BIGINT) AS is_filled,
    revenue_usd,
    bid_floor_usd
FROM (
    SELECT *,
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
    WHERE CAST(event_timestamp AS DATE) >= DATE '2026-03-01'
) AS ranked
WHERE rn = 1 AND event_timestamp <= TIMESTAMP '2026-03-31 18:00:00'
