WITH grid AS (
    SELECT DISTINCT CAST(event_timestamp AS DATE) AS event_date, age_days
    FROM ad_events, (VALUES (0), (1), (3), (7), (10), (30), (100000)) AS a(age_days)
), cutoffs AS (
    SELECT DISTINCT event_date + age_days AS cutoff FROM grid WHERE age_days < 100000
    UNION SELECT DATE '9999-01-01'
), known AS (
    SELECT cutoff, CAST(event_timestamp AS DATE) AS event_date, revenue_usd
    FROM (
        SELECT c.cutoff, e.*, row_number() OVER (
            PARTITION BY c.cutoff, event_id
            ORDER BY _loaded_at DESC NULLS LAST, event_type DESC NULLS LAST,
                event_timestamp DESC NULLS LAST, publisher_id DESC NULLS LAST,
                site_domain DESC NULLS LAST, ad_unit_id DESC NULLS LAST,
                campaign_id DESC NULLS LAST, advertiser_id DESC NULLS LAST,
                device_type DESC NULLS LAST, country_code DESC NULLS LAST,
                browser DESC NULLS LAST, revenue_usd DESC NULLS LAST,
                bid_floor_usd DESC NULLS LAST, is_filled DESC NULLS LAST
        ) AS rn
        FROM cutoffs AS c JOIN ad_events AS e ON CAST(e._loaded_at AS DATE) <= c.cutoff
    ) WHERE rn = 1
), sums AS (
    SELECT cutoff, event_date, count(*) AS events, sum(revenue_usd) AS revenue FROM known GROUP BY ALL
)
SELECT g.event_date, g.age_days,
    COALESCE(k.events, 0) AS known_events,
    CAST(COALESCE(k.revenue, 0) AS DECIMAL(38, 6)) AS known_revenue_usd,
    CAST(COALESCE(f.revenue, 0) AS DECIMAL(38, 6)) AS final_revenue_usd,
    CASE WHEN f.revenue <> 0 THEN CAST(COALESCE(k.revenue, 0) AS DOUBLE) / CAST(f.revenue AS DOUBLE) END AS known_share
FROM grid AS g
LEFT JOIN sums AS k ON k.event_date = g.event_date AND k.cutoff = g.event_date + g.age_days
LEFT JOIN sums AS f ON f.event_date = g.event_date AND f.cutoff = DATE '9999-01-01'
WHERE g.age_days < 100000
