SELECT message_id, strftime(publish_time, '%Y-%m-%d %H:%M:%S') AS timestamp, estado,
       {'type': j ->> '$.geometry.type', 'coordinates': [[v.lon, v.lat] FOR v IN line]} AS geometry,
       j ->> '$.geometry.type' AS type,
       {'type': 'linestring', 'coordinates': [[v.lon, v.lat] FOR v IN line]} AS coordinates
FROM valid_deliveries
WHERE feed = 'lanes'
