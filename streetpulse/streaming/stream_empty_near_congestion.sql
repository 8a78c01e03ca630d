SELECT s.message_id AS station_message_id, t.message_id AS traffic_message_id, s.entity_id AS id,
       t.entity_id AS idtramo, s.event_time AS station_time, t.event_time AS traffic_time,
       2 * 6371008.8 * asin(sqrt(sin(radians(t.lat - s.lat) / 2) ** 2
           + cos(radians(s.lat)) * cos(radians(t.lat)) * sin(radians(t.lon - s.lon) / 2) ** 2)) AS distance_m
FROM valid_messages s
JOIN valid_messages t ON t.event_time BETWEEN s.event_time - INTERVAL 15 MINUTE AND s.event_time + INTERVAL 15 MINUTE
WHERE s.feed = 'stations' AND s.entity_id IS NOT NULL AND s.status = 'OPEN' AND s.free_bikes = 0
  AND t.feed = 'traffic' AND t.entity_id IS NOT NULL AND t.estado = 2 AND distance_m <= 500
