-- Per entity and instant, the last record that was published within two hours of the instant.
SELECT DISTINCT ON (feed, entity_id, event_time) feed, entity_id, event_time, value
FROM valid_deliveries
WHERE entity_id IS NOT NULL AND publish_time BETWEEN event_time AND event_time + INTERVAL 2 HOUR
ORDER BY publish_time DESC, message_id DESC
