-- Thinned feed points averaged per 10 km Web Mercator cell and cycle.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM quicklook_feed),
d AS (SELECT request_id, product, rgt, cycle, list_filter(data, lambda x: x.date = date)[1] AS day FROM r WHERE data IS NOT NULL),
b AS (SELECT request_id, product, cycle, bi, day.beams[bi + 1] AS beam FROM d, range(len(day.beams)) t(bi) WHERE day IS NOT NULL),
p AS (SELECT product, cycle, pi, beam.lat_lon_elev[pi + 1] AS tr FROM b, range(len(beam.lat_lon_elev)) u(pi)),
k AS (SELECT cycle, tr[1] AS lat, tr[2] AS lon, tr[3] AS e FROM p
      WHERE tr[1] IS NOT NULL AND tr[2] IS NOT NULL AND tr[3] IS NOT NULL
        AND pi % (CASE WHEN product = 'ATL06' THEN 50 ELSE 20 END) = 0)
SELECT cycle, CAST(floor(6378137.0 * radians(lon) / 10000) AS BIGINT) AS cx,
  CAST(floor(6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) / 10000) AS BIGINT) AS cy,
  avg(e) AS mean_elevation, count(*) AS n
FROM k GROUP BY ALL
