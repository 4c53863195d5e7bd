-- Measurements inside two boxes, the second across the date line.
SELECT DISTINCT 1 AS box_id, granule_id, beam, grp, seq, lon, lat FROM track_points
WHERE lat BETWEEN 65 AND 72 AND lon BETWEEN -55 AND -45
UNION ALL
SELECT DISTINCT 2 AS box_id, granule_id, beam, grp, seq, lon, lat FROM track_points
WHERE lat BETWEEN -90 AND 90 AND (lon >= 179 OR lon <= -179)
