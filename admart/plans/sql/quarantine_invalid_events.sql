SELECT * FROM (
    SELECT *, list_filter([
        CASE WHEN event_id IS NULL OR event_timestamp IS NULL OR _loaded_at IS NULL THEN 'missing_key' END,
        CASE WHEN COALESCE(lower(event_type) NOT IN ('impression', 'viewable_impression', 'click'), true)
            THEN 'bad_event_type' END,
        CASE WHEN is_filled IS NOT NULL AND is_filled NOT IN (0, 1) THEN 'bad_is_filled' END,
        CASE WHEN revenue_usd IS NULL OR bid_floor_usd IS NULL OR bid_floor_usd < 0 THEN 'bad_money' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM ad_events
) WHERE len(reasons) > 0
