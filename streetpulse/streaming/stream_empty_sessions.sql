WITH reports AS (
    SELECT DISTINCT entity_id AS id, event_time
    FROM valid_deliveries
    WHERE feed = 'stations' AND entity_id IS NOT NULL AND event_time IS NOT NULL AND status = 'OPEN' AND free_bikes = 0
), marked AS (
    SELECT *, (event_time <= lag(event_time) OVER (PARTITION BY id ORDER BY event_time) + INTERVAL 45 MINUTE)
              IS NOT TRUE AS is_first
    FROM reports
)
SELECT id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS reports
FROM (SELECT *, sum(is_first::INTEGER) OVER (PARTITION BY id ORDER BY event_time) AS session_no FROM marked)
GROUP BY id, session_no
