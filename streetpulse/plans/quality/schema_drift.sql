WITH top_level AS (
    SELECT feed, publish_time, unnest(json_keys(j)) AS path, unnest(json_extract(j, '$.*')) AS held
    FROM (SELECT DISTINCT feed, message_id, publish_time, j FROM parsed_payloads WHERE origin = 'delivered')
), paths AS (
    SELECT * FROM top_level
    UNION ALL
    SELECT feed, publish_time, path || '.' || unnest(json_keys(held)), unnest(json_extract(held, '$.*'))
    FROM top_level
    WHERE json_type(held) = 'OBJECT'
)
SELECT feed, path, CASE
    WHEN json_type(held) = 'VARCHAR' THEN 'string'
    WHEN json_type(held) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    ELSE lower(coalesce(json_type(held), 'NULL'))
END AS json_type, count(*) AS messages, min(publish_time) AS first_published, max(publish_time) AS last_published
FROM paths
GROUP BY ALL
