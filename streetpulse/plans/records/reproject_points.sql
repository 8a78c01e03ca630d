SELECT feed, message_id, zone, northern, x AS easting, y AS northing, d.lat, d.lon
FROM valid_messages JOIN grid_degrees d ON x = line[1].x AND y = line[1].y
WHERE feed IN ('parking', 'intensity')
