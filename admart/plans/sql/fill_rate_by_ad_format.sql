SELECT f.publisher_name, u.ad_format, u.placement_type,
    CAST(sum(f.ad_requests) AS BIGINT) AS ad_requests,
    CAST(sum(f.total_filled_impressions) AS BIGINT) AS filled_impressions,
    CAST(sum(f.total_filled_impressions) AS DOUBLE) / NULLIF(CAST(sum(f.ad_requests) AS DOUBLE), 0) AS fill_rate
FROM fact_daily_full AS f
LEFT JOIN stage_ad_units AS u ON f.ad_unit_id = u.ad_unit_id
GROUP BY f.publisher_name, u.ad_format, u.placement_type
