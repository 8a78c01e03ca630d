SELECT message_id, empty_slots, free_bikes, entity_id AS id, j ->> '$.name' AS name, raw_time AS timestamp,
       latitude, longitude, j ->> '$.extra.address' AS address, (j ->> '$.extra.banking') = 'true' AS banking,
       (j ->> '$.extra.bonus') = 'true' AS bonus, status, try_cast(j ->> '$.extra.uid' AS BIGINT) AS uid,
       latitude || ',' || longitude AS location
FROM valid_deliveries
WHERE feed = 'stations'
