SELECT feed, entity_id, event_time, count(DISTINCT snapshot_id) AS snapshots, min(snapshot_id) AS snapshot_id,
       first(value ORDER BY snapshot_id, element_no) AS value
FROM judged_payloads ANTI JOIN valid_deliveries USING (feed, entity_id, event_time)
WHERE origin = 'landed' AND feed <> 'lanes' AND reason IS NULL AND entity_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
