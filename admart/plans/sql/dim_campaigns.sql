SELECT campaign_id, campaign_name, advertiser_id, advertiser_name, campaign_start_date,
    campaign_end_date, campaign_budget_usd, campaign_status,
    CASE WHEN targeting_device_types IS NULL THEN NULL
        ELSE list_filter(list_transform(string_split(targeting_device_types, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')
    END AS targeting_device_types,
    CASE WHEN targeting_countries IS NULL THEN NULL
        ELSE list_filter(list_transform(string_split(targeting_countries, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')
    END AS targeting_countries,
    created_at
FROM stage_campaigns
