SELECT e.event_id, e.event_date, e.publisher_id, e.site_domain, p.primary_domain
FROM stage_events_full AS e
JOIN dim_publishers AS p ON e.publisher_id = p.publisher_id
WHERE e.site_domain IS NOT NULL AND p.primary_domain IS NOT NULL
    AND lower(e.site_domain) <> p.primary_domain
