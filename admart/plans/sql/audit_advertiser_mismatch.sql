SELECT e.event_id, e.event_date, e.campaign_id, e.advertiser_id, c.advertiser_id AS campaign_advertiser_id
FROM stage_events_full AS e
JOIN stage_campaigns AS c ON e.campaign_id = c.campaign_id
WHERE e.advertiser_id IS NOT NULL AND e.advertiser_id <> c.advertiser_id
