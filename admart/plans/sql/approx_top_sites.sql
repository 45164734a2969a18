SELECT site_domain, estimated_events, CAST(row_number() OVER (ORDER BY estimated_events DESC, site_domain) AS INTEGER)
    AS site_rank
FROM (
    SELECT lower(site_domain) AS site_domain, CAST(count(*) AS BIGINT) AS estimated_events
    FROM stage_events_full WHERE site_domain IS NOT NULL
    GROUP BY lower(site_domain)
    ORDER BY estimated_events DESC, site_domain
    LIMIT 20
)
