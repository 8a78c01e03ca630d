WITH signals AS (
    SELECT entity_id, event_time, CASE
        WHEN value = 2 AND lag(value) OVER in_order = 2 AND lag(value, 2) OVER in_order = 2 THEN true
        WHEN value <> 2 AND lag(value) OVER in_order <> 2 THEN false
    END AS alarm
    FROM on_time_records
    WHERE feed = 'traffic'
    WINDOW in_order AS (PARTITION BY entity_id ORDER BY event_time)
), switches AS (
    SELECT * FROM signals WHERE alarm IS NOT NULL
    QUALIFY alarm <> lag(alarm, 1, false) OVER (PARTITION BY entity_id ORDER BY event_time)
)
SELECT entity_id AS idtramo, event_time AS raised_at,
       lead(event_time) OVER (PARTITION BY entity_id ORDER BY event_time) AS cleared_at
FROM switches
QUALIFY alarm
