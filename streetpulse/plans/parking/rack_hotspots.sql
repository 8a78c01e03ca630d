WITH RECURSIVE racks AS (
    SELECT entity_id AS id, line[1].x AS x, line[1].y AS y, value FROM current_records WHERE feed = 'parking'
), near AS (
    SELECT r.id, o.id AS other FROM racks r JOIN racks o ON sqrt((r.x - o.x) ** 2 + (r.y - o.y) ** 2) <= 50
), cores AS (
    SELECT id FROM near GROUP BY id HAVING count(*) >= 5
), reaches AS (
    SELECT id, id AS origin FROM cores
    UNION
    SELECT other, origin FROM reaches JOIN cores USING (id) JOIN near USING (id)
)
SELECT id, CASE WHEN id IN (SELECT id FROM cores) THEN 'core'
                WHEN hotspot_id IS NULL THEN 'noise' ELSE 'border' END AS role,
       hotspot_id, if(hotspot_id IS NULL, NULL, sum(value) OVER (PARTITION BY hotspot_id)) AS hotspot_plazas
FROM racks LEFT JOIN (SELECT id, min(origin) AS hotspot_id FROM reaches GROUP BY id) USING (id)
