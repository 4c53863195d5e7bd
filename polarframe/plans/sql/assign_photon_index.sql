-- Zero-based index running across the sorted beams of each granule and group.
WITH d AS (SELECT DISTINCT granule_id, beam, grp, seq FROM track_points)
SELECT granule_id, beam, grp, seq,
       row_number() OVER (PARTITION BY granule_id, grp ORDER BY beam, seq) - 1 AS photon_idx
FROM d
