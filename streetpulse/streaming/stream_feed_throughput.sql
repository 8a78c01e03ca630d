SELECT feed, time_bucket(INTERVAL 15 MINUTE, publish_time) AS window_start, count(*) AS deliveries,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       coalesce(max(strlen(payload)), 0) AS largest_payload
FROM payloads
WHERE origin = 'delivered'
GROUP BY ALL
