SELECT unnest(['console', 'index']) AS consumer, entity_id AS punto_medida, count(*) AS records,
       max(value) AS max_intensidad
FROM valid_deliveries
WHERE feed = 'intensity'
GROUP BY entity_id
