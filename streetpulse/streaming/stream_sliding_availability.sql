SELECT id, window_start, count(*) AS readings, min(free_bikes) AS min_bikes, max(free_bikes) AS max_bikes,
       avg(free_bikes) AS mean_bikes
FROM (
    SELECT DISTINCT entity_id AS id, event_time, free_bikes,
           time_bucket(INTERVAL 30 MINUTE, event_time) - unnest(range(4)) * INTERVAL 30 MINUTE AS window_start
    FROM valid_deliveries
    WHERE feed = 'stations' AND entity_id IS NOT NULL AND event_time IS NOT NULL AND free_bikes IS NOT NULL
)
GROUP BY ALL
