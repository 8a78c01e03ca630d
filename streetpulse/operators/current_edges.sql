-- The straight edges of the current lanes and road segments, from vertex a to vertex b.
SELECT feed, entity_id, estado, unnest(line[:-2]) AS a, unnest(line[2:]) AS b
FROM current_records
WHERE len(line) >= 2
