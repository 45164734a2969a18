WITH counts AS (
    SELECT publisher_id, country_code, device_type, browser, event_date AS bucket_date, count(*) AS events
    FROM stage_events_full
    GROUP BY ALL
), span AS (
    SELECT min(event_date) AS lo, max(event_date) AS hi FROM stage_events_full
), grid AS (
    SELECT s.publisher_id, s.country_code, s.device_type, s.browser, CAST(d AS DATE) AS bucket_date
    FROM (SELECT DISTINCT publisher_id, country_code, device_type, browser FROM counts) AS s,
        span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(d)
), filled AS (
    SELECT g.*, COALESCE(c.events, 0) AS events
    FROM grid AS g LEFT JOIN counts AS c
        ON g.publisher_id IS NOT DISTINCT FROM c.publisher_id
        AND g.country_code IS NOT DISTINCT FROM c.country_code
        AND g.device_type IS NOT DISTINCT FROM c.device_type
        AND g.browser IS NOT DISTINCT FROM c.browser
        AND g.bucket_date = c.bucket_date
), med AS (
    SELECT publisher_id, country_code, device_type, browser, CAST(median(events) AS DOUBLE) AS median_events
    FROM filled GROUP BY ALL
), bursts AS (
    SELECT c.publisher_id, c.country_code, c.device_type, c.browser, c.bucket_date,
        CAST(c.events AS BIGINT) AS events, m.median_events
    FROM counts AS c JOIN med AS m
        ON c.publisher_id IS NOT DISTINCT FROM m.publisher_id
        AND c.country_code IS NOT DISTINCT FROM m.country_code
        AND c.device_type IS NOT DISTINCT FROM m.device_type
        AND c.browser IS NOT DISTINCT FROM m.browser
    WHERE c.events >= 20 AND c.events > 5 * m.median_events
), judged AS (
    SELECT e.event_id, e.event_date, e.publisher_id, e.revenue_usd, unnest([
        CASE WHEN e.revenue_usd < 0 THEN 'negative_revenue' END,
        CASE WHEN e.campaign_id IS NOT NULL AND c.campaign_id IS NULL THEN 'orphan_campaign' END,
        CASE WHEN EXISTS (
            SELECT 1 FROM bursts AS b
            WHERE b.bucket_date = e.event_date AND b.publisher_id = e.publisher_id
                AND b.country_code IS NOT DISTINCT FROM e.country_code
                AND b.device_type IS NOT DISTINCT FROM e.device_type
                AND b.browser IS NOT DISTINCT FROM e.browser
        ) THEN 'traffic_burst' END,
        CASE WHEN u.publisher_id <> e.publisher_id THEN 'wrong_ad_unit' END,
        CASE WHEN c.advertiser_id <> e.advertiser_id THEN 'wrong_advertiser' END,
        CASE WHEN e.event_date NOT BETWEEN c.campaign_start_date AND c.campaign_end_date THEN 'out_of_flight' END
    ]) AS reason
    FROM stage_events_full AS e
    LEFT JOIN (
        SELECT DISTINCT ON (campaign_id) * FROM campaigns
        ORDER BY campaign_id, created_at DESC, campaign_name DESC NULLS LAST, advertiser_id DESC NULLS LAST,
            advertiser_name DESC NULLS LAST, campaign_start_date DESC NULLS LAST, campaign_end_date DESC NULLS LAST
    ) AS c ON c.campaign_id = e.campaign_id
    LEFT JOIN stage_ad_units AS u ON u.ad_unit_id = e.ad_unit_id
)
SELECT event_id, reason, event_date, publisher_id, revenue_usd FROM judged WHERE reason IS NOT NULL
