WITH slots AS (
    SELECT entity_id AS idtramo, isodow(local_time)::INTEGER AS weekday, hour(local_time)::INTEGER AS local_hour, estado
    FROM observed_records
    WHERE feed = 'traffic'
)
SELECT idtramo, weekday, local_hour, count(*) AS observations, avg((estado = 2)::INTEGER) AS congested_share,
       first(estado ORDER BY times DESC, estado DESC) AS usual_estado
FROM (SELECT *, count(*) OVER (PARTITION BY idtramo, weekday, local_hour, estado) AS times FROM slots)
GROUP BY ALL
