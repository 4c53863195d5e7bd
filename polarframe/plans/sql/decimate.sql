-- Every 50th ATL06 segment, else every 20th measurement, of each beam.
WITH d AS (SELECT DISTINCT ON (granule_id, beam, grp, seq) granule_id, beam, grp, seq, product, lon, lat, h FROM track_points),
n AS (SELECT *, row_number() OVER (PARTITION BY granule_id, beam, grp ORDER BY seq) AS rn FROM d)
SELECT granule_id, beam, grp, seq, product, lon, lat, h FROM n
WHERE (rn - 1) % (CASE WHEN product = 'ATL06' THEN 50 ELSE 20 END) = 0
