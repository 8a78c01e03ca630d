SELECT feed, raw_estado, estado, NOT regexp_full_match(raw_estado, '[0-9]+') AS defaulted,
       count(*) AS messages, count(DISTINCT entity_id) AS entities,
       count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM valid_messages
WHERE feed IN ('traffic', 'lanes')
GROUP BY feed, raw_estado, estado
