WITH steps AS (
    SELECT entity_id AS id, event_time::DATE AS event_day, free_bikes - lag(free_bikes) OVER in_order AS rise
    FROM observed_records
    WHERE feed = 'stations' AND status = 'OPEN' AND free_bikes >= 0
    WINDOW in_order AS (PARTITION BY entity_id ORDER BY event_time)
    QUALIFY event_time <= lag(event_time) OVER in_order + INTERVAL 1 HOUR
)
SELECT id, event_day, count(*) AS intervals, sum(if(rise < 0, -rise, 0))::BIGINT AS bikes_taken,
       sum(if(rise > 0, rise, 0))::BIGINT AS bikes_returned, sum(rise)::BIGINT AS net_change
FROM steps
GROUP BY ALL
