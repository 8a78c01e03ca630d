-- Each edge is cut where it crosses a grid line, and each piece goes to the square of its middle.
WITH cuts AS (
    SELECT *, list_sort([0, 1]
        || [(500 * k - a.x) / (b.x - a.x)
            FOR k IN range(floor(least(a.x, b.x) / 500)::BIGINT + 1, ceil(greatest(a.x, b.x) / 500)::BIGINT)]
        || [(500 * k - a.y) / (b.y - a.y)
            FOR k IN range(floor(least(a.y, b.y) / 500)::BIGINT + 1, ceil(greatest(a.y, b.y) / 500)::BIGINT)]
    ) AS fractions
    FROM current_edges
    WHERE feed = 'lanes'
)
SELECT floor((a.x + (b.x - a.x) * (t0 + t1) / 2) / 500)::BIGINT AS square_x,
       floor((a.y + (b.y - a.y) * (t0 + t1) / 2) / 500)::BIGINT AS square_y,
       estado, sum((t1 - t0) * sqrt((b.x - a.x) ** 2 + (b.y - a.y) ** 2)) AS length_m
FROM (SELECT *, unnest(fractions[:-2]) AS t0, unnest(fractions[2:]) AS t1 FROM cuts)
GROUP BY ALL
HAVING length_m >= 0.01
