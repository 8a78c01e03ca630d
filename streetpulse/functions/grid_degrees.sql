-- Each grid point in degrees, in the feeds' own zone and in a southern one (Krüger series, WGS84).
WITH scaled AS (
    SELECT x, y, zone, northern,
           (y - if(northern, 0, 1e7)) / 6364902.166165086::DOUBLE AS xi,
           (x - 5e5) / 6364902.166165086::DOUBLE AS eta
    FROM (
        SELECT DISTINCT x, y, unnest([30, 33]) AS zone, unnest([true, false]) AS northern
        FROM grid_vertices
        WHERE x >= 1e5 AND x < 1e6 AND y BETWEEN 0 AND 1e7
    )
), spherical AS (
    SELECT x, y, zone, northern,
           xi - list_sum([b * sin(2 * k * xi) * cosh(2 * k * eta) FOR b, k IN beta]) AS u,
           eta - list_sum([b * cos(2 * k * xi) * sinh(2 * k * eta) FOR b, k IN beta]) AS v
    FROM (SELECT *, [8.377321640600574e-04, 5.905869567934e-08, 1.673488880e-10, 2.1677378e-13] AS beta FROM scaled)
)
SELECT x, y, zone, northern,
       degrees(chi + list_sum([
           d * sin(2 * k * chi) FOR d, k IN [3.356551469125213e-03, 6.571873083960e-06, 1.764656400e-08, 5.4004821e-11]
       ])) AS lat,
       6 * zone - 183 + degrees(atan2(sinh(v), cos(u))) AS lon
FROM (SELECT *, asin(sin(u) / cosh(v)) AS chi FROM spherical)
