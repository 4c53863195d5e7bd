-- Granule indices per granule and whether another granule shares them.
WITH d AS (SELECT DISTINCT ON (granule_id, beam, grp, seq) * FROM track_points),
g AS (SELECT granule_id, CAST(rgt AS BIGINT) * 100 + cycle AS gran_idx, count(*) AS n_rows,
             CAST(count(DISTINCT beam) AS INT) AS n_beams FROM d GROUP BY 1, 2),
s AS (SELECT gran_idx, count(DISTINCT granule_id) AS k FROM g GROUP BY 1)
SELECT granule_id, gran_idx, n_rows, n_beams, k > 1 AS collides FROM g JOIN s USING (gran_idx)
