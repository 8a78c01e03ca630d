SELECT id, (row_number() OVER (PARTITION BY id ORDER BY round(distance_m * 1000), entity_id))::INTEGER AS place,
       entity_id AS other_id, free_bikes, distance_m
FROM station_distances
WHERE feed = 'stations' AND entity_id <> id AND status = 'OPEN' AND free_bikes >= 1 AND distance_m <= 1000
QUALIFY place <= 3
