SELECT feed, entity_id, count(*) AS deliveries, (sum(count(*)) OVER (PARTITION BY feed))::BIGINT AS feed_rows
FROM valid_deliveries
WHERE feed IN ('traffic', 'intensity', 'stations') AND entity_id IS NOT NULL
GROUP BY feed, entity_id
QUALIFY 20 * deliveries >= feed_rows
