WITH outcomes AS (
    SELECT p.feed, p.message_id, entity_id, event_time, value, CASE
        WHEN p.feed NOT IN ('traffic', 'parking', 'intensity', 'lanes', 'stations') THEN 'unknown_feed'
        WHEN EXISTS (
            SELECT 1 FROM payloads d WHERE d.origin = 'delivered' AND d.feed = p.feed AND d.message_id = p.message_id
        ) THEN 'already_delivered'
        ELSE coalesce(reason, 'recovered')
    END AS outcome
    FROM payloads p LEFT JOIN judged_payloads USING (row_id)
    WHERE p.origin = 'parked'
)
SELECT feed, message_id, outcome, if(outcome = 'recovered', COLUMNS(['entity_id', 'event_time', 'value']), NULL)
FROM outcomes
