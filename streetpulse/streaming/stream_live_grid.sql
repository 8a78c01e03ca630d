SELECT floor(lat / 0.005)::BIGINT AS cell_y, floor(lon / 0.005)::BIGINT AS cell_x, count(*) AS stations,
       sum(free_bikes)::BIGINT AS free_bikes, sum(empty_slots)::BIGINT AS empty_slots
FROM current_records
WHERE feed = 'stations' AND lat IS NOT NULL
GROUP BY ALL
