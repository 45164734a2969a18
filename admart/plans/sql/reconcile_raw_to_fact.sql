WITH copies AS (
    SELECT *, CAST(event_timestamp AS DATE) AS event_date, row_number() OVER (PARTITION BY ad_events) AS repeat
    FROM ad_events
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id, event_date >= DATE '2026-03-01', repeat = 1
        ORDER BY _loaded_at DESC NULLS LAST, event_type DESC NULLS LAST,
            event_timestamp DESC NULLS LAST, publisher_id DESC NULLS LAST,
            site_domain DESC NULLS LAST, ad_unit_id DESC NULLS LAST,
            campaign_id DESC NULLS LAST, advertiser_id DESC NULLS LAST,
            device_type DESC NULLS LAST, country_code DESC NULLS LAST,
            browser DESC NULLS LAST, revenue_usd DESC NULLS LAST,
            bid_floor_usd DESC NULLS LAST, is_filled DESC NULLS LAST
    ) AS place FROM copies
), fates AS (
    SELECT event_date, revenue_usd, CASE
        WHEN event_date < DATE '2026-03-01' THEN 'before_start'
        WHEN repeat > 1 THEN 'repeated'
        WHEN place > 1 THEN 'superseded'
        WHEN event_timestamp > TIMESTAMP '2026-03-31 18:00:00' THEN 'future_dated'
        ELSE 'staged' END AS fate
    FROM ranked
), fact AS (
    SELECT date, sum(ad_requests)::BIGINT AS requests, sum(total_revenue_usd) AS revenue FROM fact_daily_full GROUP BY date
)
SELECT event_date, count(*) AS copies,
    count(*) FILTER (fate = 'before_start') AS before_start,
    count(*) FILTER (fate = 'repeated') AS repeated,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'future_dated') AS future_dated,
    count(*) FILTER (fate = 'staged') AS staged,
    COALESCE(any_value(fact.requests), 0) AS fact_requests,
    CAST(sum(revenue_usd) AS DECIMAL(38, 6)) AS loaded_revenue_usd,
    CAST(COALESCE(any_value(fact.revenue), 0) AS DECIMAL(38, 6)) AS fact_revenue_usd
FROM fates LEFT JOIN fact ON fact.date = event_date
GROUP BY event_date
