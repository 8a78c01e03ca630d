SELECT * FROM traffic_status
