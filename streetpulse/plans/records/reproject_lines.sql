SELECT feed, message_id, (generate_subscripts(line, 1) - 1)::INTEGER AS vertex_no,
       unnest(line).lon AS lon, unnest(line).lat AS lat
FROM valid_messages
WHERE feed IN ('traffic', 'lanes')
