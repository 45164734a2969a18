WITH per AS (
    SELECT publisher_name, CAST(sum(total_revenue_usd) AS DECIMAL(38, 6)) AS total_revenue_usd
    FROM fact_daily_full
    GROUP BY publisher_name
), total AS (
    SELECT sum(total_revenue_usd) AS t FROM fact_daily_full
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY total_revenue_usd DESC NULLS LAST, publisher_name ASC) AS rn
    FROM per
)
SELECT CAST(rn AS INTEGER) AS revenue_rank, publisher_name, total_revenue_usd,
    CAST(total_revenue_usd AS DOUBLE) / NULLIF(CAST(total.t AS DOUBLE), 0) AS revenue_share
FROM ranked, total
WHERE rn <= 10
