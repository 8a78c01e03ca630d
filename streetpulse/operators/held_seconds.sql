-- How long each observation is in force on each day: until the next one, one hour at most.
WITH spans AS (
    SELECT *, least(next_time, event_time + INTERVAL 1 HOUR) AS held_until FROM observed_records
)
SELECT feed, entity_id, estado, status, free_bikes, empty_slots, midnight::DATE AS event_day,
       (epoch_us(least(held_until, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(event_time, midnight)))
           * 0.000001 AS seconds
FROM (SELECT *, unnest(range(date_trunc('day', event_time), held_until, INTERVAL 1 DAY)) AS midnight FROM spans)
