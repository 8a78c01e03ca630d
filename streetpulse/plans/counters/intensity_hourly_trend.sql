SELECT punto_medida, h.hour_start, h.level,
       h.level - max(e.level) FILTER (e.hour_start = h.hour_start - INTERVAL 1 HOUR) AS hourly_change,
       max(e.level) FILTER (e.hour_start = h.hour_start - INTERVAL 24 HOUR) AS level_day_before,
       avg(e.level) FILTER (e.hour_start > h.hour_start - INTERVAL 24 HOUR) AS moving_mean
FROM counter_hours h JOIN counter_hours e USING (punto_medida)
WHERE e.hour_start <= h.hour_start
GROUP BY punto_medida, h.hour_start, h.level
