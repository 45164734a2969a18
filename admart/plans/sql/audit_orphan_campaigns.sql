SELECT e.event_id, e.event_date, e.publisher_id, e.campaign_id, e.advertiser_id, e.revenue_usd
FROM stage_events_full AS e
WHERE e.campaign_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM stage_campaigns AS c WHERE c.campaign_id = e.campaign_id)
