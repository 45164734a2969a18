SELECT 'publishers' AS entity, CAST(count(*) AS DOUBLE) AS count_value FROM publishers
UNION ALL SELECT 'campaigns', CAST(count(*) AS DOUBLE) FROM campaigns
UNION ALL SELECT 'ad_units', CAST(count(*) AS DOUBLE) FROM ad_units
