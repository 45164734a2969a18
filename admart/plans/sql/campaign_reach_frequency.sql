WITH matches AS (
    SELECT event_id, viewer_id FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY matched_at DESC, viewer_id DESC NULLS LAST) AS rn
        FROM event_viewers
    ) WHERE rn = 1
), per_viewer AS (
    SELECT e.campaign_id, m.viewer_id, count(*) AS n
    FROM stage_events_full AS e LEFT JOIN matches AS m ON m.event_id = e.event_id
    WHERE e.event_type = 'impression' AND e.campaign_id IS NOT NULL
    GROUP BY ALL
)
SELECT campaign_id, sum(n)::BIGINT AS impressions,
    COALESCE(sum(n) FILTER (viewer_id IS NOT NULL), 0)::BIGINT AS matched_impressions,
    count(viewer_id) AS reach,
    sum(n) FILTER (viewer_id IS NOT NULL) / count(viewer_id) AS avg_frequency,
    COALESCE(max(n) FILTER (viewer_id IS NOT NULL), 0) AS max_frequency
FROM per_viewer GROUP BY campaign_id
