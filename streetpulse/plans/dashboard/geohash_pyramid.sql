-- Bit n of a geohash says in which half a position falls after n / 2 earlier halvings of its axis.
WITH halves AS (
    SELECT feed, lat, lon, [
        floor(least(if(n % 2 = 0, (lon + 180) / 360, (lat + 90) / 180), 1 - 1e-12) * 2 ** (n // 2 + 1))::BIGINT % 2
        FOR n IN range(35)
    ] AS bits
    FROM valid_messages
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), hashed AS (
    SELECT feed, lat, lon, unnest([3, 4, 5, 6, 7]) AS zoom, array_to_string([
        '0123456789bcdefghjkmnpqrstuvwxyz'[1 + list_reduce(bits[n + 1:n + 5], lambda high, low: 2 * high + low)]
        FOR n IN range(0, 35, 5)
    ], '') AS finest
    FROM halves
)
SELECT feed, left(finest, zoom) AS geohash, zoom, count(*) AS records,
       avg(lat) AS centroid_lat, avg(lon) AS centroid_lon
FROM hashed
GROUP BY ALL
