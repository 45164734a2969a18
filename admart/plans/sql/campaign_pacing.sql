WITH spend AS (
    SELECT campaign_id, sum(revenue_usd) AS s FROM stage_events_full
    WHERE campaign_id IS NOT NULL GROUP BY campaign_id
), base AS (
    SELECT c.campaign_id, c.advertiser_id, c.campaign_status,
        CAST(greatest(date_diff('day', c.campaign_start_date, c.campaign_end_date) + 1, 0) AS INTEGER) AS flight_days,
        CAST(least(
            greatest(date_diff('day', c.campaign_start_date, least(c.campaign_end_date, DATE '2026-03-31')) + 1, 0),
            greatest(date_diff('day', c.campaign_start_date, c.campaign_end_date) + 1, 0)
        ) AS INTEGER) AS elapsed_days,
        CAST(COALESCE(s.s, 0) AS DECIMAL(38, 6)) AS spend,
        c.campaign_budget_usd
    FROM stage_campaigns AS c LEFT JOIN spend AS s ON c.campaign_id = s.campaign_id
)
SELECT *,
    CAST(spend AS DOUBLE) / NULLIF(CAST(campaign_budget_usd AS DOUBLE), 0) AS spend_share,
    CAST(elapsed_days AS DOUBLE) / NULLIF(CAST(flight_days AS DOUBLE), 0) AS expected_share,
    (CAST(spend AS DOUBLE) / NULLIF(CAST(campaign_budget_usd AS DOUBLE), 0))
        / NULLIF(CAST(elapsed_days AS DOUBLE) / NULLIF(CAST(flight_days AS DOUBLE), 0), 0) AS pace_ratio
FROM base
