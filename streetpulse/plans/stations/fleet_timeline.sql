SELECT tick, count(*) AS stations, sum(free_bikes)::BIGINT AS free_bikes,
       count(*) FILTER (free_bikes = 0) AS empty_stations
FROM (
    SELECT event_time, next_time, free_bikes,
           date_trunc('hour', event_time) + unnest(range(12)) * INTERVAL 15 MINUTE AS tick
    FROM observed_records
    WHERE feed = 'stations' AND status = 'OPEN' AND free_bikes >= 0
)
WHERE tick >= event_time AND tick < least(next_time, event_time + INTERVAL 2 HOUR)
GROUP BY tick
