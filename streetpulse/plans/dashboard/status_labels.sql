SELECT message_id, idtramo, modified, estado,
       CASE estado WHEN 0 THEN 'fluido' WHEN 1 THEN 'denso'
                   WHEN 2 THEN 'congestionado' WHEN 3 THEN 'cortado' END AS label
FROM traffic_status
