-- Each payload with the reason to reject it, if any, and its typed record.
WITH lines AS (
    SELECT row_id, bool_and(lat IS NOT NULL) AS is_on_grid,
           list({'x': v.x, 'y': v.y, 'lat': lat, 'lon': lon} ORDER BY vertex_no) AS line
    FROM grid_vertices v LEFT JOIN grid_degrees d ON v.x = d.x AND v.y = d.y AND northern
    GROUP BY row_id
), texts AS (
    SELECT p.*, if(is_on_grid, line, []) AS line,
           coalesce(is_on_grid, feed = 'stations'
               OR (feed = 'lanes' AND json_type(j, '$.geometry.coordinates') = 'ARRAY')) AS has_geometry,
           CASE feed WHEN 'traffic' THEN j ->> '$.estado'
                     WHEN 'lanes' THEN j ->> '$.properties.estado' END AS raw_estado,
           CASE feed WHEN 'parking' THEN j ->> '$.properties.plazas'
                     WHEN 'intensity' THEN j ->> '$.intensidad' END AS raw_measure,
           if(feed = 'stations', j ->> '$.timestamp', j ->> '$.modified') AS raw_time
    FROM parsed_payloads p LEFT JOIN lines USING (row_id)
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(raw_estado, '[0-9]+') THEN try_cast(raw_estado AS BIGINT)
                WHEN raw_estado IS NOT NULL THEN 0 END AS estado,
           try_cast(
               regexp_extract(raw_measure, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE
           ) AS measure,
           try_cast(j ->> '$.free_bikes' AS BIGINT) AS free_bikes,
           try_cast(j ->> '$.empty_slots' AS BIGINT) AS empty_slots,
           try_cast(j ->> '$.latitude' AS DOUBLE) AS latitude,
           try_cast(j ->> '$.longitude' AS DOUBLE) AS longitude,
           j ->> '$.extra.status' AS status,
           [format('{},{}', round(v.x * 1000)::BIGINT, round(v.y * 1000)::BIGINT) FOR v IN line] AS vertex_keys
    FROM texts
)
SELECT *,
       CASE WHEN is_mistyped THEN 'bad_json'
            WHEN lacks_key THEN 'missing_field'
            WHEN NOT has_geometry THEN 'bad_geometry'
            WHEN feed IN ('parking', 'intensity') AND isfinite(measure) IS NOT TRUE THEN 'bad_number'
            WHEN feed IN ('traffic', 'lanes') AND estado IS NULL THEN 'bad_status' END AS reason,
       CASE feed WHEN 'traffic' THEN j ->> '$.idtramo' WHEN 'parking' THEN j ->> '$.properties.id'
                 WHEN 'intensity' THEN j ->> '$.punto_medida' WHEN 'stations' THEN j ->> '$.id'
                 ELSE md5(coalesce(array_to_string(vertex_keys, ';'), '')) END AS entity_id,
       CASE WHEN feed = 'lanes' THEN publish_time
            WHEN feed <> 'parking' AND regexp_full_match(raw_time,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
            THEN make_timestamp(epoch_us(try_cast(raw_time AS TIMESTAMPTZ))) END AS event_time,
       if(feed = 'stations', if(longitude IS NULL, NULL, latitude), line[1].lat) AS lat,
       if(feed = 'stations', if(latitude IS NULL, NULL, longitude), line[1].lon) AS lon,
       CASE feed WHEN 'parking' THEN 'plazas' WHEN 'intensity' THEN 'intensidad'
                 WHEN 'stations' THEN 'free_bikes' ELSE 'estado' END AS metric,
       if(feed = 'stations', free_bikes, coalesce(measure, estado))::DOUBLE AS value,
       coalesce(list_sum([sqrt((v.x - line[i].x) ** 2 + (v.y - line[i].y) ** 2) FOR v, i IN line[2:]]), 0) AS length_m
FROM typed
