SELECT e.event_id, e.event_date, e.campaign_id, c.campaign_start_date, c.campaign_end_date,
    CAST(least(abs(date_diff('day', c.campaign_start_date, e.event_date)),
        abs(date_diff('day', c.campaign_end_date, e.event_date))) AS INTEGER) AS days_outside
FROM stage_events_full AS e
JOIN stage_campaigns AS c ON e.campaign_id = c.campaign_id
WHERE e.event_date < c.campaign_start_date OR e.event_date > c.campaign_end_date
