-- Per granule validation counts.
WITH c AS (SELECT granule_id, count(*) AS n_rows FROM track_points GROUP BY 1),
d AS (SELECT DISTINCT ON (granule_id, beam, grp, seq) * FROM track_points)
SELECT d.granule_id, any_value(c.n_rows) AS n_rows, count(*) AS n_measurements,
  any_value(c.n_rows) - count(*) AS n_repeats,
  CAST(sum(CASE WHEN abs(h) >= 1e38 AND NOT CAST(h AS VARCHAR) ILIKE '%nan%' THEN 1 ELSE 0 END) AS BIGINT) AS n_fill,
  CAST(sum(CASE WHEN h IS NULL OR CAST(h AS VARCHAR) ILIKE '%nan%' THEN 1 ELSE 0 END) AS BIGINT) AS n_nan_h,
  CAST(sum(CASE WHEN lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat) THEN 1 ELSE 0 END) AS BIGINT) AS n_no_position,
  CAST(sum(CASE WHEN delta_time IS NULL OR isnan(delta_time) THEN 1 ELSE 0 END) AS BIGINT) AS n_no_time,
  CAST(sum(CASE WHEN quality = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_suspect,
  CAST(count(DISTINCT beam) AS INT) AS n_beams, min(seq) AS first_seq, max(seq) AS last_seq
FROM d JOIN c USING (granule_id) GROUP BY d.granule_id
