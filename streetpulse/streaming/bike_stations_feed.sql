SELECT * FROM bike_stations
