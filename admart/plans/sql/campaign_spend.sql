WITH per AS (
    SELECT advertiser_id, campaign_id,
        CAST(sum(total_revenue_usd) AS DECIMAL(38, 6)) AS total_revenue_usd,
        CAST(sum(clicks) AS BIGINT) AS clicks,
        CAST(sum(impressions) AS BIGINT) AS impressions
    FROM fact_daily_full
    WHERE campaign_id IS NOT NULL
    GROUP BY advertiser_id, campaign_id
)
SELECT per.advertiser_id, per.campaign_id, c.campaign_name, per.total_revenue_usd, per.clicks,
    per.impressions, c.campaign_budget_usd,
    CAST(per.total_revenue_usd AS DOUBLE) / NULLIF(CAST(c.campaign_budget_usd AS DOUBLE), 0) AS budget_share
FROM per LEFT JOIN stage_campaigns AS c ON per.campaign_id = c.campaign_id
