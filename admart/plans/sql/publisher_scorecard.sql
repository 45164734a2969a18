WITH delivery AS (
    SELECT publisher_id, count(*) AS ad_requests, sum(is_filled) AS filled,
        count(*) FILTER (WHERE event_type = 'click') AS clicks,
        count(*) FILTER (WHERE event_type = 'impression') AS impr,
        sum(revenue_usd) AS rev,
        count(*) FILTER (WHERE revenue_usd < 0) AS neg
    FROM stage_events_full GROUP BY publisher_id
), dm AS (
    SELECT e.publisher_id, count(*) AS n
    FROM stage_events_full AS e JOIN dim_publishers AS p ON e.publisher_id = p.publisher_id
    WHERE e.site_domain IS NOT NULL AND p.primary_domain IS NOT NULL AND lower(e.site_domain) <> p.primary_domain
    GROUP BY e.publisher_id
), wu AS (
    SELECT e.publisher_id, count(*) AS n
    FROM stage_events_full AS e JOIN stage_ad_units AS u ON e.ad_unit_id = u.ad_unit_id
    WHERE u.publisher_id <> e.publisher_id GROUP BY e.publisher_id
), oc AS (
    SELECT e.publisher_id, count(*) AS n FROM stage_events_full AS e
    WHERE e.campaign_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM stage_campaigns AS c WHERE c.campaign_id = e.campaign_id)
    GROUP BY e.publisher_id
), ids AS (
    SELECT publisher_id FROM dim_publishers UNION SELECT publisher_id FROM delivery
)
SELECT i.publisher_id, p.publisher_name,
    CAST(COALESCE(d.ad_requests, 0) AS BIGINT) AS ad_requests,
    CAST(d.filled AS DOUBLE) / NULLIF(CAST(d.ad_requests AS DOUBLE), 0) AS fill_rate,
    CAST(d.clicks AS DOUBLE) / NULLIF(CAST(d.impr AS DOUBLE), 0) AS ctr,
    CAST(COALESCE(d.rev, 0) AS DECIMAL(38, 6)) AS total_revenue_usd,
    CAST(COALESCE(d.neg, 0) AS BIGINT) AS negative_revenue_events,
    CAST(COALESCE(dm.n, 0) AS BIGINT) AS domain_mismatch_events,
    CAST(COALESCE(wu.n, 0) AS BIGINT) AS wrong_unit_events,
    CAST(COALESCE(oc.n, 0) AS BIGINT) AS orphan_campaign_events
FROM ids AS i
LEFT JOIN dim_publishers AS p ON i.publisher_id = p.publisher_id
LEFT JOIN delivery AS d ON i.publisher_id IS NOT DISTINCT FROM d.publisher_id
LEFT JOIN dm ON i.publisher_id = dm.publisher_id
LEFT JOIN wu ON i.publisher_id = wu.publisher_id
LEFT JOIN oc ON i.publisher_id = oc.publisher_id
