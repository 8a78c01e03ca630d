-- The ground distance from each current station to each current station, rack and road vertex.
WITH places AS (
    SELECT feed, entity_id, status, value, free_bikes,
           unnest(if(feed = 'traffic', [v.lat FOR v IN line], [lat])) AS lat,
           unnest(if(feed = 'traffic', [v.lon FOR v IN line], [lon])) AS lon
    FROM current_records
    WHERE feed IN ('stations', 'parking', 'traffic')
)
SELECT s.entity_id AS id, p.* EXCLUDE (lat, lon),
       2 * 6371008.8 * asin(sqrt(sin(radians(p.lat - s.lat) / 2) ** 2
           + cos(radians(s.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - s.lon) / 2) ** 2)) AS distance_m
FROM current_records s JOIN places p ON p.lat BETWEEN s.lat - 0.01 AND s.lat + 0.01
WHERE s.feed = 'stations'
