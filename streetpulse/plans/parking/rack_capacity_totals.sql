SELECT ['square_tipo', 'square', 'tipo', 'total'][1 + grouping(square_x, tipo)] AS breakdown,
       square_x, square_y, tipo, count(*) AS racks, sum(value) AS plazas
FROM (
    SELECT floor(line[1].x / 1000)::BIGINT AS square_x, floor(line[1].y / 1000)::BIGINT AS square_y,
           j ->> '$.properties.tipo' AS tipo, value
    FROM current_records
    WHERE feed = 'parking'
)
GROUP BY CUBE ((square_x, square_y), tipo)
HAVING count(*) > 0
