WITH compared AS (
    SELECT feed, entity_id, event_time, publish_time,
           row_number() OVER in_order > 1 AND (value, empty_slots, status)
               IS DISTINCT FROM lag((value, empty_slots, status)) OVER in_order AS is_change
    FROM valid_messages
    WHERE feed <> 'lanes' AND entity_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY feed, entity_id, event_time ORDER BY publish_time, message_id)
), observed AS (
    SELECT feed, entity_id, event_time, count(*) AS messages,
           (epoch_us(max(publish_time) FILTER (is_change)) - epoch_us(min(publish_time))) / 1e6 AS seconds
    FROM compared
    GROUP BY ALL
)
SELECT feed, event_time::DATE AS event_day, count(*) AS observations,
       count(*) FILTER (messages > 1) AS sent_again, count(seconds) AS corrected,
       max(seconds) AS slowest_correction_s
FROM observed
GROUP BY ALL
