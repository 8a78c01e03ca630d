SELECT entity_id AS id, event_time, message_id, publish_time, free_bikes, empty_slots, status
FROM observed_records
WHERE feed = 'stations'
