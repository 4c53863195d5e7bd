-- Mean ATL06 height per track, latitude band and height band.
WITH d AS (SELECT DISTINCT ON (granule_id, beam, grp, seq) * FROM track_points
  WHERE product = 'ATL06' AND lat IS NOT NULL AND NOT isnan(lat) AND h IS NOT NULL AND NOT isnan(h) AND abs(h) < 1e38)
SELECT rgt, CAST(floor(lat / 0.1) AS BIGINT) AS lat_bin, CAST(floor(h / 50) AS BIGINT) AS h_bin,
       avg(h) AS mean_h, count(*) AS n
FROM d GROUP BY ALL
