SELECT DISTINCT ON (feed, entity_id) feed, entity_id, event_time, lat, lon, metric, value, snapshot_id
FROM judged_payloads
WHERE origin = 'landed' AND reason IS NULL AND entity_id IS NOT NULL AND (event_time IS NOT NULL OR feed = 'parking')
ORDER BY event_time DESC, publish_time DESC, snapshot_id DESC, element_no DESC
