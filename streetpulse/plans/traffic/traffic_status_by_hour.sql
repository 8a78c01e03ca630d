SELECT hour_start, count(*) FILTER (estado = 0) AS fluido, count(*) FILTER (estado = 1) AS denso,
       count(*) FILTER (estado = 2) AS congestionado, count(*) FILTER (estado = 3) AS cortado,
       count(*) FILTER (estado > 3) AS other_codes, sum(metres) AS length_m,
       sum(if(estado = 2, metres, 0)) / nullif(sum(metres), 0) AS congested_share
FROM (
    SELECT DISTINCT ON (entity_id, hour_start) date_trunc('hour', event_time) AS hour_start, estado, length_m AS metres
    FROM observed_records
    WHERE feed = 'traffic'
    ORDER BY event_time DESC
)
GROUP BY ALL
