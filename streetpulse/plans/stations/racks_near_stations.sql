SELECT id, count(entity_id) AS racks, coalesce(sum(value), 0) AS plazas,
       first(entity_id ORDER BY distance_m, entity_id) AS nearest_rack_id, min(distance_m) AS distance_m
FROM (SELECT entity_id AS id FROM current_records WHERE feed = 'stations' AND lat IS NOT NULL)
LEFT JOIN (SELECT * FROM station_distances WHERE feed = 'parking' AND distance_m <= 300) USING (id)
GROUP BY id
