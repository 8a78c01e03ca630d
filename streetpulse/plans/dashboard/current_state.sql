SELECT feed, entity_id, message_id, event_time, lat, lon, metric, value FROM current_records
