WITH per AS (
    SELECT publisher_name,
        CAST(sum(ad_requests) AS BIGINT) AS ad_requests,
        CAST(sum(total_filled_impressions) AS BIGINT) AS filled_impressions,
        CAST(sum(total_filled_impressions) AS DOUBLE) / NULLIF(CAST(sum(ad_requests) AS DOUBLE), 0) AS fill_rate
    FROM fact_daily_full
    GROUP BY publisher_name
), overall AS (
    SELECT CAST(sum(total_filled_impressions) AS DOUBLE) / NULLIF(CAST(sum(ad_requests) AS DOUBLE), 0)
        AS overall_fill_rate
    FROM fact_daily_full
)
SELECT p.publisher_name, p.ad_requests, p.filled_impressions, p.fill_rate, o.overall_fill_rate,
    p.fill_rate - o.overall_fill_rate AS gap,
    CAST(1 + (SELECT count(*) FROM per AS q WHERE q.fill_rate > p.fill_rate) AS INTEGER) AS fill_rank
FROM per AS p, overall AS o
