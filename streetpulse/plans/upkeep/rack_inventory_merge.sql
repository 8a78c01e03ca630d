SELECT entity_id AS id, value AS plazas, j ->> '$.properties.tipo' AS tipo, lat, lon, first_published,
       publish_time AS last_published, publish_time::DATE = max(publish_time::DATE) OVER () AS listed
FROM current_records
JOIN (SELECT feed, entity_id, min(publish_time) AS first_published FROM valid_deliveries GROUP BY ALL)
    USING (feed, entity_id)
WHERE feed = 'parking'
