SELECT feed, floor(lat / 0.005)::BIGINT AS cell_y, floor(lon / 0.005)::BIGINT AS cell_x, estado,
       count(*) AS entities,
       sum(value) FILTER (feed IN ('parking', 'stations')) AS total_value,
       avg(value) FILTER (feed IN ('parking', 'stations', 'intensity')) AS mean_value
FROM current_records
WHERE lat IS NOT NULL
GROUP BY ALL
