SELECT entity_id AS id, event_day, sum(seconds)::DOUBLE AS open_seconds,
       coalesce(sum(seconds) FILTER (free_bikes = 0), 0)::DOUBLE AS empty_seconds,
       coalesce(sum(seconds) FILTER (empty_slots = 0), 0)::DOUBLE AS full_seconds
FROM held_seconds
WHERE feed = 'stations' AND status = 'OPEN'
GROUP BY ALL
