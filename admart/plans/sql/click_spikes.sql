WITH daily AS (
    SELECT date, CAST(sum(clicks) AS BIGINT) AS clicks FROM fact_daily_full GROUP BY date
), med AS (
    SELECT CAST(median(clicks) AS DOUBLE) AS median_clicks FROM daily
)
SELECT date, clicks, median_clicks, CAST(clicks AS DOUBLE) / NULLIF(median_clicks, 0) AS ratio
FROM daily, med
WHERE clicks > 2 * median_clicks
