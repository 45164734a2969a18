WITH hourly AS (
    SELECT publisher_id, date_trunc('hour', event_timestamp) AS bucket_start,
        count(*) AS ad_requests, CAST(sum(is_filled) AS BIGINT) AS filled
    FROM stage_events_full GROUP BY ALL
), based AS (
    SELECT h.publisher_id, h.bucket_start, h.ad_requests, h.filled,
        COALESCE(sum(b.ad_requests), 0)::BIGINT AS base_requests, COALESCE(sum(b.filled), 0)::BIGINT AS base_filled
    FROM hourly AS h LEFT JOIN hourly AS b
        ON b.publisher_id = h.publisher_id
        AND b.bucket_start IN (SELECT h.bucket_start - to_days(CAST(d AS INTEGER)) FROM range(1, 8) AS r(d))
    GROUP BY ALL
)
SELECT publisher_id, bucket_start, ad_requests, filled AS filled_impressions,
    filled / ad_requests AS fill_rate,
    base_requests AS baseline_requests,
    CASE WHEN base_requests > 0 THEN base_filled / base_requests END AS baseline_fill_rate,
    CASE WHEN base_requests > 0 THEN filled / ad_requests - base_filled / base_requests END AS fill_rate_change,
    ad_requests >= 10 AND base_requests >= 10
        AND 4 * filled * base_requests < 3 * base_filled * ad_requests AS is_drop
FROM based
