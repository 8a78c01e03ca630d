WITH described AS (
    SELECT entity_id AS id, event_time, {
        'name': j ->> '$.name', 'address': j ->> '$.extra.address',
        'banking': (j ->> '$.extra.banking') = 'true', 'bonus': (j ->> '$.extra.bonus') = 'true',
        'latitude': latitude, 'longitude': longitude
    } AS attributes
    FROM observed_records
    WHERE feed = 'stations'
), changes AS (
    SELECT * FROM described
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY id ORDER BY event_time)
)
SELECT id, (row_number() OVER in_order)::INTEGER AS version_no, event_time AS valid_from,
       lead(event_time) OVER in_order AS valid_to, attributes.*
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY event_time)
