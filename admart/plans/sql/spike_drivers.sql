WITH daily AS (
    SELECT date, sum(clicks) AS clicks FROM fact_daily_full GROUP BY date
), spikes AS (
    SELECT date, clicks FROM daily WHERE clicks > 2 * (SELECT median(clicks) FROM daily)
), seg AS (
    SELECT f.date, f.publisher_name, f.browser, f.country_code, CAST(sum(f.clicks) AS BIGINT) AS clicks
    FROM fact_daily_full AS f JOIN spikes AS s ON f.date = s.date
    GROUP BY f.date, f.publisher_name, f.browser, f.country_code
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY date ORDER BY clicks DESC, publisher_name, browser, country_code
    ) AS rn
    FROM seg
)
SELECT r.date, CAST(r.rn AS INTEGER) AS driver_rank, r.publisher_name, r.browser, r.country_code, r.clicks,
    CAST(r.clicks AS DOUBLE) / NULLIF(CAST(s.clicks AS DOUBLE), 0) AS share
FROM ranked AS r JOIN spikes AS s ON r.date = s.date
WHERE r.rn <= 3
