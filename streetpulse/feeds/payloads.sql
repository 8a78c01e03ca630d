-- Every payload that the feeds may have to judge: delivered, landed in a response, or parked.
SELECT row_number() OVER () AS row_id, *
FROM (
    SELECT 'delivered' AS origin, feed, message_id, make_timestamp(epoch_us(publish_time)) AS publish_time,
           payload, NULL::BIGINT AS snapshot_id, NULL::INTEGER AS element_no
    FROM (
        SELECT 'traffic' AS feed, * FROM traffic_messages
        UNION ALL SELECT 'parking', * FROM parking_messages
        UNION ALL SELECT 'intensity', * FROM intensity_messages
        UNION ALL SELECT 'lanes', * FROM lane_messages
        UNION ALL SELECT 'stations', * FROM station_messages
    )
    UNION ALL
    SELECT 'landed', feed, NULL, fetched_at, payload, snapshot_id, element_no FROM landed_elements
    UNION ALL
    SELECT DISTINCT 'parked', feed, message_id, make_timestamp(epoch_us(publish_time)),
           try(decode(payload_bytes)), NULL, NULL
    FROM dead_letters
)
