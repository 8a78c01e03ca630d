WITH documents AS (
    SELECT 'traffic' AS feed, to_json(d) AS document FROM (SELECT * EXCLUDE (message_id) FROM traffic_status) d
    UNION ALL
    SELECT 'parking', to_json(d)
    FROM (SELECT * EXCLUDE (message_id, lat, lon), lat AS location FROM rack_documents) d
    UNION ALL
    SELECT 'intensity', to_json(d)
    FROM (SELECT * EXCLUDE (message_id, lat, lon), lat AS location FROM counter_documents) d
    UNION ALL
    SELECT 'lanes', to_json(d) FROM (SELECT * EXCLUDE (message_id) FROM bike_lanes) d
    UNION ALL
    SELECT 'stations', to_json(d) FROM (SELECT * EXCLUDE (message_id) FROM bike_stations) d
)
SELECT feed, field, field_no::INTEGER AS field_no, count(*) AS documents,
       count(*) FILTER (json_type(document, '$.' || field) = 'NULL') AS null_values
FROM (
    SELECT *, unnest(json_keys(document)) AS field, generate_subscripts(json_keys(document), 1) AS field_no
    FROM documents
)
GROUP BY ALL
