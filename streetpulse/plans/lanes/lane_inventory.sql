SELECT entity_id AS lane_id, estado, len(line)::INTEGER AS vertices, length_m, messages, first_published, last_published
FROM current_records
JOIN (
    SELECT feed, entity_id, count(*) AS messages, min(publish_time) AS first_published,
           max(publish_time) AS last_published
    FROM valid_messages
    GROUP BY ALL
) USING (feed, entity_id)
WHERE feed = 'lanes'
