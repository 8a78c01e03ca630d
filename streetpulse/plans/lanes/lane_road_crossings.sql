-- In whole millimetres the test is exact: the boxes meet, and no edge has the other all on one side.
WITH edges AS (
    SELECT feed, entity_id, estado, round(a.x * 1000)::HUGEINT AS x1, round(a.y * 1000)::HUGEINT AS y1,
           round(b.x * 1000)::HUGEINT AS x2, round(b.y * 1000)::HUGEINT AS y2, x2 - x1 AS dx, y2 - y1 AS dy
    FROM current_edges
), shares AS (
    SELECT entity_id AS idtramo, avg((estado = 2)::INTEGER) AS congested_share
    FROM observed_records
    WHERE feed = 'traffic'
    GROUP BY ALL
)
SELECT DISTINCT l.entity_id AS lane_id, idtramo, l.estado AS lane_estado, r.estado AS road_estado, congested_share
FROM edges l
JOIN edges r ON least(l.x1, l.x2) <= greatest(r.x1, r.x2) AND least(r.x1, r.x2) <= greatest(l.x1, l.x2)
            AND least(l.y1, l.y2) <= greatest(r.y1, r.y2) AND least(r.y1, r.y2) <= greatest(l.y1, l.y2)
JOIN shares ON idtramo = r.entity_id
WHERE l.feed = 'lanes' AND r.feed = 'traffic'
  AND sign(l.dx * (r.y1 - l.y1) - l.dy * (r.x1 - l.x1)) * sign(l.dx * (r.y2 - l.y1) - l.dy * (r.x2 - l.x1)) <= 0
  AND sign(r.dx * (l.y1 - r.y1) - r.dy * (l.x1 - r.x1)) * sign(r.dx * (l.y2 - r.y1) - r.dy * (l.x2 - r.x1)) <= 0
