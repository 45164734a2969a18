SELECT
    CAST(round(CAST(COALESCE(sum(total_revenue_usd), 0) AS DECIMAL(38, 6)), 2) AS DECIMAL(38, 2)) AS revenue_usd,
    CAST(COALESCE(sum(ad_requests), 0) AS BIGINT) AS ad_requests,
    CAST(COALESCE(sum(total_filled_impressions), 0) AS BIGINT) AS filled_impressions,
    CAST(COALESCE(sum(impressions), 0) AS BIGINT) AS impressions,
    CAST(COALESCE(sum(viewable_impressions), 0) AS BIGINT) AS viewable_impressions,
    CAST(COALESCE(sum(clicks), 0) AS BIGINT) AS clicks,
    CAST(sum(total_filled_impressions) AS DOUBLE) / NULLIF(CAST(sum(ad_requests) AS DOUBLE), 0) AS fill_rate,
    CAST(sum(clicks) AS DOUBLE) / NULLIF(CAST(sum(impressions) AS DOUBLE), 0) AS ctr,
    CAST(sum(viewable_impressions) AS DOUBLE) / NULLIF(CAST(sum(impressions) AS DOUBLE), 0) AS viewability_rate
FROM fact_daily_full
