WITH aged AS (
    SELECT *, event_time < (
        SELECT date_trunc('day', max(publish_time)) FROM payloads WHERE origin = 'delivered' AND feed = 'intensity'
    ) AS is_old
    FROM observed_records
    WHERE feed = 'intensity'
)
SELECT entity_id AS punto_medida, if(is_old, date_trunc('day', event_time), event_time) AS period_start,
       if(is_old, 'daily', 'raw') AS tier, count(*) AS observations,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM aged
GROUP BY ALL
