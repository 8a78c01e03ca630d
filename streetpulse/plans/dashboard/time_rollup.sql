SELECT feed, entity_id, date_trunc('hour', event_time) AS window_start, count(*) AS observations,
       min(value) AS min_value, max(value) AS max_value, sum(value) AS sum_value, avg(value) AS mean_value
FROM observed_records
WHERE feed IN ('intensity', 'stations') AND value IS NOT NULL
GROUP BY ALL
