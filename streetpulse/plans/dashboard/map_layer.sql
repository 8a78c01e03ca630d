SELECT feed, message_id, entity_id, event_time, lat, lon, metric, value FROM valid_deliveries
