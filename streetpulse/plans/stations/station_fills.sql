-- The share of working docks that hold a bike, for each observation that tells.
SELECT entity_id AS id, isodow(local_time) >= 6 AS weekend, hour(local_time)::INTEGER AS local_hour,
       free_bikes / (free_bikes::DOUBLE + empty_slots) AS fill
FROM observed_records
WHERE feed = 'stations' AND status = 'OPEN' AND least(free_bikes, empty_slots) >= 0
      AND free_bikes::DOUBLE + empty_slots > 0
