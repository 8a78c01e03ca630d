WITH RECURSIVE congested AS (
    SELECT DISTINCT ON (hour_start, entity_id) date_trunc('hour', event_time) AS hour_start, entity_id, length_m,
           [vertex_keys[1], vertex_keys[-1]] AS ends
    FROM observed_records
    WHERE feed = 'traffic' AND estado = 2
    ORDER BY event_time DESC
), ends AS (
    SELECT hour_start, entity_id, unnest(ends) AS junction FROM congested
), reaches AS (
    SELECT hour_start, entity_id, entity_id AS origin FROM congested
    UNION
    SELECT hour_start, beyond.entity_id, origin
    FROM reaches JOIN ends USING (hour_start, entity_id) JOIN ends beyond USING (hour_start, junction)
)
SELECT hour_start, entity_id AS idtramo, jam_id, count(*) OVER jam AS segments, sum(length_m) OVER jam AS length_m
FROM congested
JOIN (SELECT hour_start, entity_id, min(origin) AS jam_id FROM reaches GROUP BY ALL) USING (hour_start, entity_id)
WINDOW jam AS (PARTITION BY hour_start, jam_id)
