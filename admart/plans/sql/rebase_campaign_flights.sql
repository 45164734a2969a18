SELECT campaign_id, campaign_name, advertiser_id, advertiser_name,
    CAST(campaign_start_date + INTERVAL 30 DAY AS DATE) AS campaign_start_date,
    CAST(campaign_end_date + INTERVAL 30 DAY AS DATE) AS campaign_end_date,
    campaign_budget_usd, campaign_status, targeting_device_types, targeting_countries, created_at
FROM campaigns
