-- 2nd and 98th height percentiles per product over valid heights.
WITH d AS (SELECT DISTINCT ON (granule_id, beam, grp, seq) * FROM track_points
  WHERE h IS NOT NULL AND NOT isnan(h) AND abs(h) < 1e38)
SELECT product, count(*) AS n, quantile_cont(h, 0.02) AS p02, quantile_cont(h, 0.98) AS p98 FROM d GROUP BY 1
