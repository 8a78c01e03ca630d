-- Per segment and hour, the share of its observations that report congestion.
SELECT entity_id AS idtramo, date_trunc('hour', event_time) AS hour_start, avg((estado = 2)::INTEGER) AS congestion
FROM observed_records
WHERE feed = 'traffic'
GROUP BY ALL
