SELECT entity_id AS id, event_time, message_id, j ->> '$.name' AS name, status, free_bikes, empty_slots
FROM current_records
WHERE feed = 'stations'
