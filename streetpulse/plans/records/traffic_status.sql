SELECT message_id, entity_id AS idtramo, j ->> '$.denominacion' AS denominacion, raw_time AS modified, estado,
       {'type': 'linestring', 'coordinates': [[v.lon, v.lat] FOR v IN line]} AS location, j ->> '$.uri' AS uri
FROM valid_deliveries
WHERE feed = 'traffic'
