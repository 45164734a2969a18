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
