WITH neighbours AS (
    SELECT DISTINCT punto_medida, idtramo
    FROM (SELECT entity_id AS punto_medida, line[1] AS p FROM current_records WHERE feed = 'intensity')
    JOIN (SELECT entity_id AS idtramo, unnest(line) AS v FROM current_records WHERE feed = 'traffic')
        ON sqrt((p.x - v.x) ** 2 + (p.y - v.y) ** 2) <= 300
)
SELECT punto_medida, idtramo, count(*) AS shared_hours,
       if(count(DISTINCT level) > 1 AND count(DISTINCT congestion) > 1, corr(level, congestion), NULL) AS correlation
FROM neighbours JOIN counter_hours USING (punto_medida) JOIN segment_hours USING (idtramo, hour_start)
GROUP BY ALL
HAVING count(*) >= 24
