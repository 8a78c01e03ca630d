WITH compared AS (
    SELECT entity_id, event_time, value, lag(value) OVER in_order AS previous,
           coalesce(value < previous AND lead(value) OVER in_order >= previous, false) AS is_dip
    FROM observed_records
    WHERE feed = 'intensity' AND value >= 0
    WINDOW in_order AS (PARTITION BY entity_id ORDER BY event_time)
), based AS (
    SELECT *, count(*) FILTER (value <> previous) OVER counter AS changes,
           count(*) FILTER (value > previous) OVER counter AS rises,
           lag(if(is_dip, NULL, value) IGNORE NULLS) OVER (counter ORDER BY event_time) AS base
    FROM compared
    WINDOW counter AS (PARTITION BY entity_id)
)
SELECT entity_id AS punto_medida, event_time,
       CASE WHEN changes < 12 OR rises < 0.8 * changes THEN 'plain' WHEN previous IS NULL THEN 'first'
            WHEN is_dip THEN 'dip' WHEN value < base THEN 'reset' ELSE 'increment' END AS kind,
       CASE kind WHEN 'plain' THEN value WHEN 'reset' THEN value WHEN 'increment' THEN value - base END AS passages
FROM based
