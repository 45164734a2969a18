SELECT 'stg_ad_events' AS table_name, CAST(count(*) AS BIGINT) AS rows, min(event_date) AS min_date, max(event_date) AS max_date FROM stage_events_full
UNION ALL
SELECT 'stg_publishers', CAST(count(*) AS BIGINT), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM stage_publishers
UNION ALL
SELECT 'dim_publishers', CAST(count(*) AS BIGINT), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM dim_publishers
UNION ALL
SELECT 'stg_campaigns', CAST(count(*) AS BIGINT), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM stage_campaigns
UNION ALL
SELECT 'stg_ad_units', CAST(count(*) AS BIGINT), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM stage_ad_units
UNION ALL
SELECT 'fct_ad_events_daily' AS table_name, CAST(count(*) AS BIGINT) AS rows, min(date) AS min_date, max(date) AS max_date FROM fact_daily_full
