WITH flagged AS (
    SELECT e.event_id, e.event_date, e.campaign_id, e.device_type, e.country_code,
        COALESCE(e.device_type IS NOT NULL AND d.targeting_device_types IS NOT NULL
            AND len(d.targeting_device_types) > 0
            AND NOT list_contains(list_transform(d.targeting_device_types, lambda x: lower(x)), lower(e.device_type)),
            false) AS off_device,
        COALESCE(e.country_code IS NOT NULL AND d.targeting_countries IS NOT NULL
            AND len(d.targeting_countries) > 0
            AND NOT list_contains(list_transform(d.targeting_countries, lambda x: lower(x)), lower(e.country_code)),
            false) AS off_country
    FROM stage_events_full AS e
    JOIN (
        SELECT campaign_id,
            CASE WHEN targeting_device_types IS NULL THEN NULL ELSE list_filter(
                list_transform(string_split(targeting_device_types, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') END
                AS targeting_device_types,
            CASE WHEN targeting_countries IS NULL THEN NULL ELSE list_filter(
                list_transform(string_split(targeting_countries, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') END
                AS targeting_countries
        FROM stage_campaigns
    ) AS d ON e.campaign_id = d.campaign_id
)
SELECT * FROM flagged WHERE off_device OR off_country
