SELECT COALESCE(p.publisher_name, 'unknown') AS publisher_name, u.ad_format,
    CAST(count(*) AS BIGINT) AS filled_events,
    CAST(count(*) FILTER (WHERE e.revenue_usd < e.bid_floor_usd) AS BIGINT) AS below_floor_events,
    CAST(sum(e.revenue_usd) AS DECIMAL(38, 6)) AS revenue_usd,
    CAST(COALESCE(sum(e.revenue_usd) FILTER (WHERE e.revenue_usd < e.bid_floor_usd), 0) AS DECIMAL(38, 6))
        AS below_floor_revenue_usd,
    CAST(COALESCE(sum(e.bid_floor_usd - e.revenue_usd) FILTER (WHERE e.revenue_usd < e.bid_floor_usd), 0)
        AS DECIMAL(38, 6)) AS shortfall_usd,
    CAST(count(*) FILTER (WHERE e.revenue_usd < e.bid_floor_usd) AS DOUBLE) / count(*) AS below_floor_share
FROM stage_events_full AS e
LEFT JOIN dim_publishers AS p ON e.publisher_id = p.publisher_id
LEFT JOIN stage_ad_units AS u ON e.ad_unit_id = u.ad_unit_id
WHERE e.is_filled = 1
GROUP BY ALL
