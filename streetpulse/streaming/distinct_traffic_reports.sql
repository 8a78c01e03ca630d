-- Each report with all of its messages; the job may name any one of them.
SELECT entity_id AS idtramo, event_time, estado, list(DISTINCT message_id) AS message_ids
FROM valid_deliveries
WHERE feed = 'traffic' AND entity_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
