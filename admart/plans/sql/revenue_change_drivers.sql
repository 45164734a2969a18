WITH weekly AS (
    SELECT CAST(date_trunc('week', event_date) AS DATE) AS week, publisher_id, count(*) AS r, sum(is_filled) AS f, sum(revenue_usd) AS v
    FROM stage_events_full GROUP BY ALL
), both_weeks AS (
    SELECT k.w AS week_start, k.publisher_id, COALESCE(n.r, 0) AS r1, COALESCE(p.r, 0) AS r0, COALESCE(n.f, 0) AS f1,
        COALESCE(p.f, 0) AS f0, COALESCE(n.v, 0)::DECIMAL(38, 6) AS v1, COALESCE(p.v, 0)::DECIMAL(38, 6) AS v0
    FROM (
        SELECT w, publisher_id FROM (SELECT unnest([DATE '2026-03-09', DATE '2026-03-16', DATE '2026-03-23']) AS w) AS weeks
        CROSS JOIN (SELECT DISTINCT publisher_id FROM weekly) AS publishers
    ) AS k
    LEFT JOIN weekly AS n ON n.publisher_id = k.publisher_id AND n.week = k.w
    LEFT JOIN weekly AS p ON p.publisher_id = k.publisher_id AND p.week = k.w - 7
)
SELECT week_start, publisher_id, v1 AS revenue_usd, v0 AS previous_revenue_usd,
    round(CASE WHEN f1 * f0 = 0 THEN v1 - v0 ELSE (r1 - r0) * v0::DOUBLE / r0 END, 9) AS traffic_effect,
    round(CASE WHEN f1 * f0 = 0 THEN 0 ELSE r1 * (f1 / r1 - f0 / r0) * v0::DOUBLE / f0 END, 9) AS fill_effect,
    round(CASE WHEN f1 * f0 = 0 THEN 0 ELSE f1 * (v1::DOUBLE / f1 - v0::DOUBLE / f0) END, 9) AS price_effect
FROM both_weeks WHERE r1 + r0 > 0
