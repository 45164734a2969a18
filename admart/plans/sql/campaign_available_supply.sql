WITH targets AS (
    SELECT *, string_split(regexp_replace(lower(targeting_device_types), '\s*,\s*', ',', 'g'), ',') AS devices,
        string_split(regexp_replace(lower(targeting_countries), '\s*,\s*', ',', 'g'), ',') AS countries
    FROM stage_campaigns
), cells AS (
    SELECT event_date, lower(device_type) AS device, lower(country_code) AS country, campaign_id, count(*) AS n,
        count(*) FILTER (is_filled = 0) AS unfilled
    FROM stage_events_full GROUP BY ALL
)
SELECT c.campaign_id, COALESCE(sum(e.n), 0)::BIGINT AS fitting_requests, COALESCE(sum(e.unfilled), 0)::BIGINT AS unfilled_requests,
    COALESCE(sum(e.n) FILTER (e.campaign_id = c.campaign_id), 0)::BIGINT AS own_events,
    COALESCE(sum(e.n) FILTER (e.campaign_id = c.campaign_id), 0) / sum(e.n) AS own_share
FROM targets AS c LEFT JOIN cells AS e
    ON e.event_date BETWEEN c.campaign_start_date AND c.campaign_end_date
    AND (e.device IS NULL OR COALESCE(trim(c.targeting_device_types), '') = '' OR list_contains(c.devices, e.device))
    AND (e.country IS NULL OR COALESCE(trim(c.targeting_countries), '') = '' OR list_contains(c.countries, e.country))
GROUP BY c.campaign_id
