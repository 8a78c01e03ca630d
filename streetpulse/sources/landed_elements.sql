-- The objects in the entity array of each usable response.
WITH arrays AS (
    SELECT snapshot_id, feed, make_timestamp(epoch_us(fetched_at)) AS fetched_at, CASE
        WHEN feed IN ('traffic', 'intensity') THEN json_extract(whole, '$[*]')
        WHEN feed IN ('parking', 'lanes') THEN json_extract(whole, '$.features[*]')
        WHEN feed = 'stations' THEN json_extract(whole, '$.network.stations[*]')
    END AS items
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS whole FROM api_snapshots)
    WHERE http_status = 200
)
SELECT snapshot_id, (place - 1)::INTEGER AS element_no, feed, fetched_at, CASE feed
    WHEN 'traffic' THEN item ->> '$.idtramo'
    WHEN 'intensity' THEN item ->> '$.punto_medida'
    WHEN 'parking' THEN item ->> '$.properties.id'
    WHEN 'stations' THEN item ->> '$.id'
END AS entity_id, item::VARCHAR AS payload
FROM (SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place FROM arrays)
WHERE json_type(item) = 'OBJECT'
