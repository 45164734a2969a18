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
    WHERE _loaded_at <= TIMESTAMP '2026-03-20 18:00:00'
        AND CAST(event_timestamp AS DATE) >= DATE '2026-03-01'
), run1 AS (
    SELECT * FROM ordered
    WHERE rn = 1 AND event_timestamp <= TIMESTAMP '2026-03-20 18:00:00'
        AND NOT (d BETWEEN DATE '2026-03-05' AND DATE '2026-03-12')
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
        AND CAST(event_timestamp AS DATE) BETWEEN DATE '2026-03-05' AND DATE '2026-03-12'
), run2 AS (
    SELECT * FROM ordered2 WHERE rn = 1 AND event_timestamp <= TIMESTAMP '2026-03-31 18:00:00'
), kept AS (
    SELECT * FROM run1 UNION ALL SELECT * FROM run2
)
SELECT event_timestamp, d AS event_date, CAST(date_trunc('month', d) AS DATE) AS event_month, event_id,
    lower(event_type) AS event_type, publisher_id, site_domain, ad_unit_id,
    NULLIF(campaign_id, 0) AS campaign_id, NULLIF(advertiser_id, 0) AS advertiser_id, device_type,
    lower(country_code) AS country_code, browser, CAST(COALESCE(is_filled, 0) AS BIGINT) AS is_filled,
    revenue_usd, bid_floor_usd
FROM kept
