WITH daily AS (
    SELECT date, CAST(sum(total_revenue_usd) AS DECIMAL(38, 6)) AS rev
    FROM fact_daily_full
    WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-31'
    GROUP BY date
)
SELECT CAST(count(*) AS BIGINT) AS days,
    avg(CAST(rev AS DOUBLE)) AS mean_daily_revenue,
    CAST(min(rev) AS DECIMAL(38, 6)) AS min_daily_revenue,
    CAST(max(rev) AS DECIMAL(38, 6)) AS max_daily_revenue,
    CAST(sum(rev) AS DECIMAL(38, 6)) AS total_revenue_usd
FROM daily
