WITH centred AS (
    SELECT entity_id AS punto_medida, event_time, value AS intensidad,
           median(value) OVER (PARTITION BY entity_id) AS median_value
    FROM observed_records
    WHERE feed = 'intensity'
)
SELECT *, (intensidad - median_value) / mad AS score
FROM (SELECT *, median(abs(intensidad - median_value)) OVER (PARTITION BY punto_medida) AS mad FROM centred)
WHERE mad > 0 AND abs(intensidad - median_value) > 10 * mad
