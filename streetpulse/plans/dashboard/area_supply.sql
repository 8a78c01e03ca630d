-- A ray going north from a point inside crosses an odd number of edges.
WITH inside AS (
    SELECT area_id, feed, entity_id, value, free_bikes
    FROM current_records JOIN area_edges ON lon >= least(a.lon, b.lon) AND lon < greatest(a.lon, b.lon)
    WHERE feed IN ('parking', 'stations') AND lat < a.lat + (b.lat - a.lat) * (lon - a.lon) / (b.lon - a.lon)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT area_id, area_name,
       count(*) FILTER (feed = 'parking') AS racks, coalesce(sum(value) FILTER (feed = 'parking'), 0) AS plazas,
       count(*) FILTER (feed = 'stations') AS stations, coalesce(sum(free_bikes), 0)::BIGINT AS free_bikes
FROM (SELECT DISTINCT area_id, area_name FROM area_edges) LEFT JOIN inside USING (area_id)
GROUP BY ALL
