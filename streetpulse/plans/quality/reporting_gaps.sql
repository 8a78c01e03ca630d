SELECT feed, entity_id, event_time AS gap_start, if(next_time <= present, next_time, NULL) AS gap_end,
       (epoch_us(least(next_time, present)) - epoch_us(event_time)) / 1e6 AS gap_seconds
FROM observed_records
JOIN (SELECT feed, max(publish_time) AS present FROM payloads WHERE origin = 'delivered' GROUP BY feed) USING (feed)
WHERE gap_seconds > 7200
