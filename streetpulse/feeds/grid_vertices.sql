-- Each vertex of a payload's line, or its one point. x and y are null unless they are decimals.
WITH shapes AS (
    SELECT row_id, CASE feed
        WHEN 'traffic' THEN CASE WHEN json_valid(j ->> '$.coordinates') THEN (j ->> '$.coordinates')::JSON END
        WHEN 'lanes' THEN json_extract(j, '$.geometry.coordinates')
        WHEN 'parking' THEN json_array(json_extract(j, '$.geometry.coordinates'))
        WHEN 'intensity' THEN json_array(json_array(j ->> '$.ycoord', j ->> '$.xcoord'))
    END AS shape
    FROM parsed_payloads
), texts AS (
    SELECT row_id, (place - 1)::INTEGER AS vertex_no, item ->> '$[0]' AS x, item ->> '$[1]' AS y
    FROM (
        SELECT row_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
        FROM (SELECT row_id, json_extract(shape, '$[*]') AS items FROM shapes)
    )
)
SELECT row_id, vertex_no,
       try_cast(regexp_extract(COLUMNS('^[xy]$'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
FROM texts
