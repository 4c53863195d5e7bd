-- Web Mercator coordinates of each measurement with a position.
SELECT DISTINCT granule_id, beam, grp, seq,
       6378137.0 * radians(lon) AS x, 6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y
FROM track_points WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
