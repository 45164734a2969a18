SELECT ad_unit_id,
    CAST(sum(impressions) AS BIGINT) AS impressions,
    CAST(sum(viewable_impressions) AS BIGINT) AS viewable_impressions,
    CAST(sum(viewable_impressions) AS DOUBLE) / NULLIF(CAST(sum(impressions) AS DOUBLE), 0) AS viewability_rate
FROM fact_daily_full
GROUP BY ad_unit_id
