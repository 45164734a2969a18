SELECT 'stg_ad_events' AS model, 'event_id' AS column_name, 'unique' AS "check", CAST(count(*) AS BIGINT) AS failures FROM (SELECT event_id FROM stage_events_full WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_ad_events', 'event_id', 'not_null', CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) FROM stage_events_full
UNION ALL
SELECT 'stg_ad_events', 'event_timestamp', 'not_null', CAST(count(*) FILTER (WHERE event_timestamp IS NULL) AS BIGINT) FROM stage_events_full
UNION ALL
SELECT 'stg_ad_events', 'is_filled', 'accepted_values', CAST(count(*) FILTER (WHERE is_filled IS NOT NULL AND is_filled NOT IN (0, 1)) AS BIGINT) FROM stage_events_full
UNION ALL
SELECT 'stg_publishers' AS model, 'publisher_id' AS column_name, 'unique' AS "check", CAST(count(*) AS BIGINT) AS failures FROM (SELECT publisher_id FROM stage_publishers WHERE publisher_id IS NOT NULL GROUP BY publisher_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_publishers', 'publisher_id', 'not_null', CAST(count(*) FILTER (WHERE publisher_id IS NULL) AS BIGINT) FROM stage_publishers
UNION ALL
SELECT 'stg_publishers', 'publisher_name', 'not_null', CAST(count(*) FILTER (WHERE publisher_name IS NULL) AS BIGINT) FROM stage_publishers
UNION ALL
SELECT 'dim_publishers' AS model, 'publisher_id' AS column_name, 'unique' AS "check", CAST(count(*) AS BIGINT) AS failures FROM (SELECT publisher_id FROM dim_publishers WHERE publisher_id IS NOT NULL GROUP BY publisher_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_publishers', 'publisher_id', 'not_null', CAST(count(*) FILTER (WHERE publisher_id IS NULL) AS BIGINT) FROM dim_publishers
UNION ALL
SELECT 'dim_publishers', 'publisher_name', 'not_null', CAST(count(*) FILTER (WHERE publisher_name IS NULL) AS BIGINT) FROM dim_publishers
UNION ALL
SELECT 'stg_campaigns' AS model, 'campaign_id' AS column_name, 'unique' AS "check", CAST(count(*) AS BIGINT) AS failures FROM (SELECT campaign_id FROM stage_campaigns WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_campaigns', 'campaign_id', 'not_null', CAST(count(*) FILTER (WHERE campaign_id IS NULL) AS BIGINT) FROM stage_campaigns
UNION ALL
SELECT 'stg_campaigns', 'advertiser_id', 'not_null', CAST(count(*) FILTER (WHERE advertiser_id IS NULL) AS BIGINT) FROM stage_campaigns
UNION ALL
SELECT 'stg_ad_units' AS model, 'ad_unit_id' AS column_name, 'unique' AS "check", CAST(count(*) AS BIGINT) AS failures FROM (SELECT ad_unit_id FROM stage_ad_units WHERE ad_unit_id IS NOT NULL GROUP BY ad_unit_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_ad_units', 'ad_unit_id', 'not_null', CAST(count(*) FILTER (WHERE ad_unit_id IS NULL) AS BIGINT) FROM stage_ad_units
UNION ALL
SELECT 'stg_ad_units', 'publisher_id', 'not_null', CAST(count(*) FILTER (WHERE publisher_id IS NULL) AS BIGINT) FROM stage_ad_units
UNION ALL
SELECT 'stg_ad_units', 'is_active', 'accepted_values', CAST(count(*) FILTER (WHERE is_active IS NOT NULL AND is_active NOT IN (0, 1)) AS BIGINT) FROM stage_ad_units
UNION ALL
SELECT 'fct_ad_events_daily' AS model, 'unique_key' AS column_name, 'unique' AS "check", CAST(count(*) AS BIGINT) AS failures FROM (SELECT unique_key FROM fact_daily_full WHERE unique_key IS NOT NULL GROUP BY unique_key HAVING count(*) > 1)
UNION ALL
SELECT 'fct_ad_events_daily', 'unique_key', 'not_null', CAST(count(*) FILTER (WHERE unique_key IS NULL) AS BIGINT) FROM fact_daily_full
UNION ALL
SELECT 'fct_ad_events_daily', 'date', 'not_null', CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) FROM fact_daily_full
