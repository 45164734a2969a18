SELECT unique_key, strftime(date, '%Y-%m-%d') AS date, strftime(month, '%Y-%m-%d') AS month, site_domain,
    ad_unit_id, CAST(campaign_id AS VARCHAR) AS campaign_id, CAST(advertiser_id AS VARCHAR) AS advertiser_id,
    device_type, country_code, browser, publisher_name, publisher_category,
    CAST(ad_requests AS VARCHAR) AS ad_requests,
    CAST(total_filled_impressions AS VARCHAR) AS total_filled_impressions,
    CAST(impressions AS VARCHAR) AS impressions,
    CAST(viewable_impressions AS VARCHAR) AS viewable_impressions,
    CAST(clicks AS VARCHAR) AS clicks,
    CAST(total_revenue_usd AS VARCHAR) AS total_revenue_usd,
    CAST(total_bid_floor_usd AS VARCHAR) AS total_bid_floor_usd
FROM fact_daily_full
