SELECT event_day, (row_number() OVER (PARTITION BY event_day ORDER BY sum(seconds) DESC, entity_id))::INTEGER AS place,
       entity_id AS idtramo, sum(seconds)::DOUBLE AS congested_seconds
FROM held_seconds
WHERE feed = 'traffic' AND estado = 2
GROUP BY event_day, entity_id
QUALIFY place <= 10
