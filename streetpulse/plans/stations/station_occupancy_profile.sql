SELECT id, weekend, local_hour, count(*) AS observations, avg(fill) AS mean_fill, median(fill) AS median_fill
FROM station_fills
GROUP BY ALL
