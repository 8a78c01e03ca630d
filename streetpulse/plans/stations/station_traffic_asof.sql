WITH roads AS (
    SELECT id AS entity_id, first(entity_id ORDER BY round(distance_m * 100), entity_id) AS idtramo
    FROM station_distances
    WHERE feed = 'traffic' AND distance_m <= 500
    GROUP BY id
), readings AS (
    SELECT entity_id AS id, event_time, free_bikes, idtramo
    FROM observed_records LEFT JOIN roads USING (entity_id)
    WHERE feed = 'stations'
)
SELECT readings.*, if(event_time <= traffic_time + INTERVAL 1 HOUR, COLUMNS(['traffic_time', 'estado']), NULL)
FROM readings
ASOF LEFT JOIN (SELECT entity_id, event_time AS traffic_time, estado FROM observed_records WHERE feed = 'traffic')
    ON idtramo = entity_id AND event_time >= traffic_time
