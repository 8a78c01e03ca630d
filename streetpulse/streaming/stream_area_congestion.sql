WITH reports AS (
    SELECT DISTINCT entity_id, date_trunc('hour', event_time) AS hour_start, estado, unnest(line) AS v
    FROM valid_deliveries
    WHERE feed = 'traffic' AND entity_id IS NOT NULL AND event_time IS NOT NULL AND estado IN (2, 3)
), inside AS (
    SELECT area_id, v
    FROM (SELECT DISTINCT v FROM reports)
    JOIN area_edges ON v.lon >= least(a.lon, b.lon) AND v.lon < greatest(a.lon, b.lon)
    WHERE v.lat < a.lat + (b.lat - a.lat) * (v.lon - a.lon) / (b.lon - a.lon)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT area_id, hour_start, count(DISTINCT entity_id) FILTER (estado = 2) AS congested_segments,
       count(DISTINCT entity_id) FILTER (estado = 3) AS closed_segments
FROM reports JOIN inside USING (v)
GROUP BY ALL
