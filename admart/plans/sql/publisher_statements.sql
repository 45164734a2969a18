WITH closes(statement_month) AS (
    VALUES (DATE '2026-02-01'), (DATE '2026-03-01'), (DATE '2026-04-01')
), known AS (
    SELECT c.statement_month, e.*, row_number() OVER (
        PARTITION BY c.statement_month, event_id
        ORDER BY _loaded_at DESC, event_type DESC NULLS LAST, event_timestamp DESC NULLS LAST,
            publisher_id DESC NULLS LAST, site_domain DESC NULLS LAST, ad_unit_id DESC NULLS LAST,
            campaign_id DESC NULLS LAST, advertiser_id DESC NULLS LAST, device_type DESC NULLS LAST,
            country_code DESC NULLS LAST, browser DESC NULLS LAST, revenue_usd DESC NULLS LAST,
            bid_floor_usd DESC NULLS LAST, is_filled DESC NULLS LAST
    ) AS rn
    FROM closes AS c JOIN ad_events AS e
        ON CAST(e._loaded_at AS DATE) <= c.statement_month + INTERVAL 1 MONTH + INTERVAL 9 DAY
), totals AS (
    SELECT statement_month, publisher_id, CAST(date_trunc('month', event_timestamp) AS DATE) AS earning_month,
        count(*) AS n, COALESCE(sum(revenue_usd), 0) AS usd
    FROM known
    WHERE rn = 1 AND date_trunc('month', event_timestamp) <= statement_month
    GROUP BY ALL
), changes AS (
    SELECT * FROM totals
    UNION ALL
    SELECT CAST(statement_month + INTERVAL 1 MONTH AS DATE), publisher_id, earning_month, -n, -usd
    FROM totals WHERE statement_month < DATE '2026-04-01'
)
SELECT statement_month, publisher_id, earning_month, CAST(sum(n) AS BIGINT) AS events,
    CAST(sum(usd) AS DECIMAL(38, 6)) AS revenue_usd
FROM changes
GROUP BY ALL
HAVING sum(n) <> 0 OR sum(usd) <> 0
