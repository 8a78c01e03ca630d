WITH messages AS (
    SELECT feed, message_id, publish_time, reason, count(*) AS copies,
           if(reason IS NULL, (epoch_us(publish_time) - epoch_us(event_time)) / 1e6, NULL) AS lag_s
    FROM judged_payloads
    WHERE origin = 'delivered' AND feed IN ('traffic', 'intensity', 'stations')
    GROUP BY ALL
)
SELECT feed, date_trunc('hour', publish_time) AS hour_start, sum(copies)::BIGINT AS deliveries,
       count(*) AS messages, count(reason) AS invalid, count(*) - count(reason) - count(lag_s) AS untimed,
       count(*) FILTER (lag_s > 7200) AS late, count(*) FILTER (lag_s < 0) AS early, median(lag_s) AS median_lag_s
FROM messages
GROUP BY ALL
