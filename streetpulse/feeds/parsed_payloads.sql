-- Each payload as the JSON object j, with the faults that its keys and their types have.
WITH required (feed, paths, types) AS (VALUES
    ('traffic', ['idtramo', 'denominacion', 'modified', 'estado', 'coordinates', 'uri'], NULL),
    ('parking', ['type', 'properties.plazas', 'properties.tipo', 'properties.id'], NULL),
    ('parking', ['geometry.type', 'geometry.coordinates'], NULL),
    ('parking', ['properties', 'geometry'], ['OBJECT']),
    ('intensity', ['modified', 'intensidad', 'punto_medida', 'angulo', 'ycoord', 'xcoord', 'uri'], NULL),
    ('lanes', ['properties.estado', 'geometry.type', 'geometry.coordinates'], NULL),
    ('lanes', ['properties', 'geometry'], ['OBJECT']),
    ('stations', ['id', 'name', 'timestamp', 'extra.address', 'extra.status'], NULL),
    ('stations', ['empty_slots', 'free_bikes', 'extra.uid'], ['BIGINT', 'UBIGINT']),
    ('stations', ['latitude', 'longitude'], ['BIGINT', 'UBIGINT', 'DOUBLE']),
    ('stations', ['extra.banking', 'extra.bonus'], ['BOOLEAN']),
    ('stations', ['extra'], ['OBJECT'])
), objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS j
    FROM payloads
), faults AS (
    SELECT row_id, bool_or(j IS NULL OR (found <> 'NULL' AND NOT list_contains(types, found))) AS is_mistyped,
           bool_or(found IS NULL) AS lacks_key
    FROM (
        SELECT row_id, j, types, json_type(j, '$.' || path) AS found
        FROM objects JOIN (SELECT feed, unnest(paths) AS path, types FROM required) USING (feed)
    )
    GROUP BY row_id
)
SELECT * FROM objects JOIN faults USING (row_id)
