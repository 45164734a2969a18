WITH graded AS (
    SELECT e.*,
        e.event_date AS g_date,
        COALESCE(e.site_domain, 'unknown') AS g_site,
        COALESCE(e.ad_unit_id, 'unknown') AS g_unit,
        COALESCE(e.device_type, 'unknown') AS g_device,
        COALESCE(e.country_code, 'unknown') AS g_country,
        COALESCE(e.browser, 'unknown') AS g_browser,
        COALESCE(p.publisher_name, 'unknown') AS g_name,
        p.publisher_category AS g_category
    FROM stage_events_full AS e
    LEFT JOIN dim_publishers AS p ON e.publisher_id = p.publisher_id
), chosen AS (
    SELECT * FROM fact_daily_full
    WHERE date = DATE '2026-03-15' AND browser = 'Samsung Internet' AND country_code = 'br'
)
SELECT g.event_timestamp, g.event_date, g.event_month, g.event_id, g.event_type, g.publisher_id,
    g.site_domain, g.ad_unit_id, g.campaign_id, g.advertiser_id, g.device_type, g.country_code,
    g.browser, g.is_filled, g.revenue_usd, g.bid_floor_usd, c.unique_key
FROM graded AS g
JOIN chosen AS c
    ON g.g_date IS NOT DISTINCT FROM c.date
    AND g.g_site IS NOT DISTINCT FROM c.site_domain
    AND g.g_unit IS NOT DISTINCT FROM c.ad_unit_id
    AND g.campaign_id IS NOT DISTINCT FROM c.campaign_id
    AND g.advertiser_id IS NOT DISTINCT FROM c.advertiser_id
    AND g.g_device IS NOT DISTINCT FROM c.device_type
    AND g.g_country IS NOT DISTINCT FROM c.country_code
    AND g.g_browser IS NOT DISTINCT FROM c.browser
    AND g.g_name IS NOT DISTINCT FROM c.publisher_name
    AND g.g_category IS NOT DISTINCT FROM c.publisher_category
