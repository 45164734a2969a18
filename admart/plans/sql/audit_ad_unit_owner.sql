SELECT e.event_id, e.event_date, e.publisher_id, e.ad_unit_id, u.publisher_id AS owner_publisher_id
FROM stage_events_full AS e
JOIN stage_ad_units AS u ON e.ad_unit_id = u.ad_unit_id
WHERE u.publisher_id <> e.publisher_id
