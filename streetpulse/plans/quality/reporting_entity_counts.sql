-- The exact counts that the sketches estimate.
WITH seen AS (
    SELECT DISTINCT feed, publish_time::DATE AS seen_on, entity_id FROM valid_deliveries WHERE entity_id IS NOT NULL
)
SELECT feed, publish_day, count(*) FILTER (seen_on = publish_day) AS entities,
       count(DISTINCT entity_id) AS entities_7d
FROM (SELECT DISTINCT feed, seen_on AS publish_day FROM seen) JOIN seen USING (feed)
WHERE seen_on BETWEEN publish_day - 6 AND publish_day
GROUP BY ALL
