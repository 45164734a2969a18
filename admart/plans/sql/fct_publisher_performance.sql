SELECT
    e.event_date AS date,
    e.publisher_id,
    p.publisher_name,
    p.publisher_category,
    CAST(count(*) AS BIGINT) AS ad_requests,
    CAST(COALESCE(sum(e.is_filled), 0) AS BIGINT) AS total_filled_impressions,
    CAST(count(*) FILTER (WHERE e.event_type = 'impression') AS BIGINT) AS impressions,
    CAST(count(*) FILTER (WHERE e.event_type = 'viewable_impression') AS BIGINT) AS viewable_impressions,
    CAST(count(*) FILTER (WHERE e.event_type = 'click') AS BIGINT) AS clicks,
    CAST(sum(e.revenue_usd) AS DECIMAL(38, 6)) AS total_revenue_usd,
    CAST(sum(e.bid_floor_usd) AS DECIMAL(38, 6)) AS total_bid_floor_usd
FROM stage_events_full AS e
LEFT JOIN dim_publishers AS p ON e.publisher_id = p.publisher_id
GROUP BY e.event_date, e.publisher_id, p.publisher_name, p.publisher_category
