WITH counts AS (
    SELECT message_id, j ->> '$.id' AS id, j ->> '$.timestamp' AS timestamp,
           try_cast(j ->> ['$.free_bikes', '$.empty_slots', '$.extra.slots'] AS BIGINT[]) AS n
    FROM parsed_payloads
    WHERE origin = 'delivered' AND feed = 'stations' AND json_exists(j, '$.id') AND json_exists(j, '$.timestamp')
      AND json_type(j, '$.free_bikes') IN ('BIGINT', 'UBIGINT', 'NULL')
      AND json_type(j, '$.empty_slots') IN ('BIGINT', 'UBIGINT', 'NULL')
      AND json_type(j, '$.extra.slots') IN ('BIGINT', 'UBIGINT', 'NULL')
)
SELECT *
FROM (
    SELECT * EXCLUDE (n), unnest(['occupied', 'free', 'unusable']) AS dock_state,
           unnest([n[1], n[2], try(n[3] - n[1] - n[2])]) AS docks
    FROM counts
)
WHERE docks > 0
