SELECT entity_id AS punto_medida, local_time::DATE AS local_day, count(*) AS observations,
       avg(value) AS mean_value, max(value) AS peak_value,
       first(event_time ORDER BY value DESC, event_time) AS peak_time,
       if(avg(value) > 0, max(value) / avg(value), NULL) AS peak_ratio
FROM observed_records
WHERE feed = 'intensity'
GROUP BY ALL
