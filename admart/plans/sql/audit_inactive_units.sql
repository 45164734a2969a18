SELECT e.event_id, e.event_date, e.publisher_id, e.ad_unit_id
FROM stage_events_full AS e
WHERE e.ad_unit_id IN (SELECT ad_unit_id FROM stage_ad_units WHERE is_active = 0)
