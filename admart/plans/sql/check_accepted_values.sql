SELECT 'stg_ad_events' AS model, 'is_filled' AS column_name, CAST(is_filled AS BIGINT) AS value,
    CAST(count(*) AS BIGINT) AS rows
FROM stage_events_full WHERE is_filled IS NOT NULL AND is_filled NOT IN (0, 1) GROUP BY is_filled
UNION ALL
SELECT 'stg_ad_units', 'is_active', CAST(is_active AS BIGINT), CAST(count(*) AS BIGINT)
FROM stage_ad_units WHERE is_active IS NOT NULL AND is_active NOT IN (0, 1) GROUP BY is_active
