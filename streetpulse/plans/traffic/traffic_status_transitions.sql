WITH steps AS (
    SELECT entity_id AS idtramo, lag(estado) OVER (PARTITION BY entity_id ORDER BY event_time) AS from_estado,
           estado AS to_estado
    FROM observed_records
    WHERE feed = 'traffic'
    QUALIFY event_time <= previous_time + INTERVAL 1 HOUR
)
SELECT *, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY idtramo, from_estado) AS probability
FROM steps
GROUP BY idtramo, from_estado, to_estado
