SELECT event_id, is_filled, revenue_usd,
    CASE WHEN revenue_usd < 0 THEN 'negative_revenue' ELSE 'unfilled_with_revenue' END AS rule
FROM stage_events_full
WHERE revenue_usd < 0 OR (is_filled <> 1 AND revenue_usd <> 0)
