SELECT publisher_id,
    CAST(count(*) FILTER (WHERE revenue_usd < 0) AS BIGINT) AS negative_events,
    CAST(COALESCE(sum(revenue_usd) FILTER (WHERE revenue_usd > 0), 0) AS DECIMAL(38, 6)) AS gross_revenue_usd,
    CAST(COALESCE(sum(revenue_usd) FILTER (WHERE revenue_usd < 0), 0) AS DECIMAL(38, 6)) AS negative_revenue_usd,
    CAST(COALESCE(sum(revenue_usd), 0) AS DECIMAL(38, 6)) AS net_revenue_usd
FROM stage_events_full
GROUP BY publisher_id
HAVING count(*) FILTER (WHERE revenue_usd < 0) > 0
