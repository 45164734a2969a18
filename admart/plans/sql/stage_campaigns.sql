SELECT campaign_id, campaign_name, advertiser_id, advertiser_name, campaign_start_date,
    campaign_end_date, campaign_budget_usd, campaign_status, targeting_device_types,
    targeting_countries, created_at
FROM (
    SELECT *,
        row_number() OVER (
            PARTITION BY campaign_id
            ORDER BY created_at DESC NULLS LAST, campaign_name DESC NULLS LAST,
                advertiser_id DESC NULLS LAST, advertiser_name DESC NULLS LAST,
                campaign_start_date DESC NULLS LAST, campaign_end_date DESC NULLS LAST,
                campaign_budget_usd DESC NULLS LAST, campaign_status DESC NULLS LAST,
                targeting_device_types DESC NULLS LAST, targeting_countries DESC NULLS LAST
        ) AS rn
    FROM campaigns
) AS ranked
WHERE rn = 1
