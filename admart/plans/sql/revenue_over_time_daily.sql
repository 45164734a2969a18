SELECT date, publisher_name, CAST(sum(total_revenue_usd) AS DECIMAL(38, 6)) AS total_revenue_usd
FROM fact_daily_full
GROUP BY date, publisher_name
