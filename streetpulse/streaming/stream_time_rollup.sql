SELECT entity_id AS punto_medida, time_bucket(INTERVAL 3 HOUR, event_time) AS window_start, count(*) AS readings,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM on_time_records
WHERE feed = 'intensity'
GROUP BY ALL
