WITH matches AS (
    SELECT event_id, viewer_id FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY matched_at DESC, viewer_id DESC NULLS LAST) AS rn
        FROM event_viewers
    ) WHERE rn = 1
), audience AS (
    SELECT DISTINCT c.advertiser_id, e.campaign_id, m.viewer_id
    FROM stage_events_full AS e
    JOIN matches AS m ON m.event_id = e.event_id AND m.viewer_id IS NOT NULL
    JOIN stage_campaigns AS c ON c.campaign_id = e.campaign_id
    WHERE e.event_type = 'impression'
), reach AS (
    SELECT campaign_id, count(*) AS n FROM audience GROUP BY campaign_id
)
SELECT a.advertiser_id, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, ra.n AS reach_a, rb.n AS reach_b,
    count(*) AS shared_viewers, count(*) / max(least(ra.n, rb.n)) AS overlap_share
FROM audience AS a
JOIN audience AS b ON b.advertiser_id = a.advertiser_id AND b.viewer_id = a.viewer_id AND a.campaign_id < b.campaign_id
JOIN reach AS ra ON ra.campaign_id = a.campaign_id
JOIN reach AS rb ON rb.campaign_id = b.campaign_id
GROUP BY a.advertiser_id, a.campaign_id, b.campaign_id, ra.n, rb.n
