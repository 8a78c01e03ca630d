-- The newest record of each entity.
SELECT DISTINCT ON (feed, entity_id) *
FROM valid_deliveries
WHERE entity_id IS NOT NULL AND (event_time IS NOT NULL OR feed = 'parking')
ORDER BY event_time DESC, publish_time DESC, message_id DESC
