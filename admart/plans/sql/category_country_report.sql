SELECT p.publisher_category, p.country_code AS publisher_country,
    CAST(count(*) AS BIGINT) AS ad_requests,
    CAST(COALESCE(sum(e.is_filled), 0) AS BIGINT) AS filled_impressions,
    CAST(count(*) FILTER (WHERE e.event_type = 'impression') AS BIGINT) AS impressions,
    CAST(count(*) FILTER (WHERE e.event_type = 'click') AS BIGINT) AS clicks,
    CAST(sum(e.revenue_usd) AS DECIMAL(38, 6)) AS total_revenue_usd,
    CAST(COALESCE(sum(e.is_filled), 0) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS fill_rate,
    CAST(count(*) FILTER (WHERE e.event_type = 'click') AS DOUBLE)
        / NULLIF(CAST(count(*) FILTER (WHERE e.event_type = 'impression') AS DOUBLE), 0) AS ctr
FROM stage_events_full AS e
LEFT JOIN dim_publishers AS p ON e.publisher_id = p.publisher_id
GROUP BY p.publisher_category, p.country_code
