SELECT feed, count(row_id) AS received, count(row_id) - count(reason) AS indexed, count(reason) AS rejected
FROM (SELECT unnest(['traffic', 'parking', 'intensity', 'lanes', 'stations']) AS feed)
LEFT JOIN (SELECT * FROM judged_payloads WHERE origin = 'delivered') USING (feed)
GROUP BY feed
