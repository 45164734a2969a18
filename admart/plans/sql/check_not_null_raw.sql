SELECT column_name, CAST(null_rows AS BIGINT) AS null_rows FROM (
    SELECT
        count(*) FILTER (WHERE event_id IS NULL) AS event_id,
        count(*) FILTER (WHERE event_type IS NULL) AS event_type,
        count(*) FILTER (WHERE event_timestamp IS NULL) AS event_timestamp,
        count(*) FILTER (WHERE publisher_id IS NULL) AS publisher_id,
        count(*) FILTER (WHERE site_domain IS NULL) AS site_domain,
        count(*) FILTER (WHERE ad_unit_id IS NULL) AS ad_unit_id,
        count(*) FILTER (WHERE campaign_id IS NULL) AS campaign_id,
        count(*) FILTER (WHERE advertiser_id IS NULL) AS advertiser_id,
        count(*) FILTER (WHERE device_type IS NULL) AS device_type,
        count(*) FILTER (WHERE country_code IS NULL) AS country_code,
        count(*) FILTER (WHERE browser IS NULL) AS browser,
        count(*) FILTER (WHERE revenue_usd IS NULL) AS revenue_usd,
        count(*) FILTER (WHERE bid_floor_usd IS NULL) AS bid_floor_usd,
        count(*) FILTER (WHERE is_filled IS NULL) AS is_filled,
        count(*) FILTER (WHERE _loaded_at IS NULL) AS _loaded_at
    FROM ad_events
) UNPIVOT (null_rows FOR column_name IN (
    event_id, event_type, event_timestamp, publisher_id, site_domain, ad_unit_id, campaign_id,
    advertiser_id, device_type, country_code, browser, revenue_usd, bid_floor_usd, is_filled, _loaded_at))
