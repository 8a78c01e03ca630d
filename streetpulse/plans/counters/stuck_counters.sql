SELECT entity_id AS punto_medida, min(event_time) AS first_time, max(event_time) AS last_time,
       value AS intensidad, count(*) AS observations
FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY event_time)
              - row_number() OVER (PARTITION BY entity_id, value ORDER BY event_time) AS spell
    FROM observed_records
    WHERE feed = 'intensity'
)
GROUP BY entity_id, value, spell
HAVING count(*) >= 6
