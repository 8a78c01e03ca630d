WITH listings AS (
    SELECT DISTINCT ON (feed, listing_day, entity_id) feed, publish_time::DATE AS listing_day, entity_id, value,
           if(feed = 'parking', {'tipo': j ->> '$.properties.tipo', 'x': line[1].x, 'y': line[1].y}, NULL) AS details,
           dense_rank() OVER (PARTITION BY feed ORDER BY publish_time::DATE) AS listing_no
    FROM valid_deliveries
    WHERE feed IN ('parking', 'lanes') AND entity_id IS NOT NULL
    ORDER BY publish_time DESC, message_id DESC
), compared AS (
    SELECT feed, listing_no, entity_id, earlier.value AS old_value, later.value AS new_value
    FROM (SELECT * REPLACE (listing_no + 1 AS listing_no) FROM listings) earlier
    FULL JOIN listings later USING (feed, listing_no, entity_id)
    WHERE earlier.value IS DISTINCT FROM later.value OR earlier.details IS DISTINCT FROM later.details
)
SELECT feed, listing_day, entity_id,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_value, new_value
FROM compared JOIN (SELECT DISTINCT feed, listing_no, listing_day FROM listings) USING (feed, listing_no)
WHERE listing_no > 1
