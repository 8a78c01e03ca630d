-- The intensity documents without location, whose last digits depend on the maths library.
SELECT message_id, raw_time AS timestamp, value AS intensidad, entity_id AS punto_medida,
       j ->> '$.angulo' AS angulo, line[1].x AS ycoord, line[1].y AS xcoord, j ->> '$.uri' AS uri, lat, lon
FROM valid_deliveries
WHERE feed = 'intensity'
