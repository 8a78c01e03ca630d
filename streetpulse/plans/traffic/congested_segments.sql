SELECT entity_id AS idtramo, event_time, j ->> '$.denominacion' AS denominacion, lat, lon
FROM observed_records
WHERE feed = 'traffic' AND estado = 2
