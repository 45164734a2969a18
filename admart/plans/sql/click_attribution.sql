WITH matches AS (
    SELECT event_id, viewer_id FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY matched_at DESC, viewer_id DESC NULLS LAST) AS rn
        FROM event_viewers
    ) WHERE rn = 1
), seen AS (
    SELECT e.*, m.viewer_id FROM stage_events_full AS e LEFT JOIN matches AS m ON m.event_id = e.event_id
    WHERE e.campaign_id IS NOT NULL
), touches AS (
    SELECT c.event_id, c.campaign_id, t.publisher_id,
        pow(0.5, (epoch_us(c.event_timestamp) - epoch_us(t.event_timestamp)) / (7 * 86400 * 1e6)) AS weight
    FROM seen AS c LEFT JOIN seen AS t
        ON t.viewer_id = c.viewer_id AND t.campaign_id = c.campaign_id AND t.event_type = 'impression'
        AND t.event_timestamp < c.event_timestamp
    WHERE c.event_type = 'click'
), credits AS (
    SELECT *, COALESCE(weight / sum(weight) OVER (PARTITION BY event_id), 1) AS credit FROM touches
)
SELECT campaign_id, publisher_id, sum(credit) AS credited_clicks, count(DISTINCT event_id) AS assisted_clicks
FROM credits GROUP BY campaign_id, publisher_id
