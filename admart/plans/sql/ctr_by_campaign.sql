SELECT campaign_id, advertiser_id,
    CAST(sum(impressions) AS BIGINT) AS impressions,
    CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(sum(clicks) AS DOUBLE) / NULLIF(CAST(sum(impressions) AS DOUBLE), 0) AS ctr
FROM fact_daily_full
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id, advertiser_id
