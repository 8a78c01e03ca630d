-- Per counter and hour, the mean reading.
SELECT entity_id AS punto_medida, date_trunc('hour', event_time) AS hour_start, avg(value) AS level
FROM observed_records
WHERE feed = 'intensity'
GROUP BY ALL
