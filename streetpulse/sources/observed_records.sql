-- Per entity and instant of the timed feeds, the record published last, with its neighbours' times.
SELECT *, lag(event_time) OVER in_order AS previous_time, lead(event_time) OVER in_order AS next_time,
       timezone('Europe/Madrid', timezone('UTC', event_time)) AS local_time
FROM (
    SELECT DISTINCT ON (feed, entity_id, event_time) *
    FROM valid_deliveries
    WHERE feed <> 'lanes' AND entity_id IS NOT NULL AND event_time IS NOT NULL
    ORDER BY publish_time DESC, message_id DESC
)
WINDOW in_order AS (PARTITION BY feed, entity_id ORDER BY event_time)
