-- The current lanes as links between the junctions at their ends.
SELECT entity_id AS lane_id, vertex_keys[1] AS src, vertex_keys[-1] AS dst, length_m,
       line[1] AS first_vertex, line[-1] AS last_vertex
FROM current_records
WHERE feed = 'lanes' AND len(line) >= 2
