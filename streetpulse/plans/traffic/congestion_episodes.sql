WITH marked AS (
    SELECT *, (estado = lag(estado) OVER (PARTITION BY entity_id ORDER BY event_time)
               AND event_time <= previous_time + INTERVAL 1 HOUR) IS NOT TRUE AS is_first
    FROM observed_records
    WHERE feed = 'traffic'
)
SELECT entity_id AS idtramo, min(event_time) AS first_time, estado, max(event_time) AS last_time,
       last(if(next_time <= event_time + INTERVAL 1 HOUR, next_time, NULL) ORDER BY event_time) AS ended_at,
       count(*) AS observations
FROM (SELECT *, sum(is_first::INTEGER) OVER (PARTITION BY entity_id ORDER BY event_time) AS episode FROM marked)
WHERE estado IN (2, 3)
GROUP BY entity_id, episode, estado
