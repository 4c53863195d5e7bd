-- Mean height per product, cycle and half-degree cell.
WITH d AS (SELECT DISTINCT ON (granule_id, beam, grp, seq) * FROM track_points
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
    AND h IS NOT NULL AND NOT isnan(h) AND abs(h) < 1e38)
SELECT product, cycle, CAST(floor(lon / 0.5) AS BIGINT) AS cx, CAST(floor(lat / 0.5) AS BIGINT) AS cy,
       avg(h) AS mean_h, count(*) AS n
FROM d GROUP BY ALL
