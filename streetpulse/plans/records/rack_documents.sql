-- The parking documents without location, whose last digits depend on the maths library.
SELECT message_id, j ->> '$.type' AS type, value AS plazas, j ->> '$.properties.tipo' AS tipo, entity_id AS id,
       j ->> '$.geometry.type' AS geotype, try_cast(j ->> '$.geometry.coordinates[*]' AS DOUBLE[]) AS coordinates,
       lat, lon
FROM valid_deliveries
WHERE feed = 'parking'
