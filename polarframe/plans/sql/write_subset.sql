-- Granules written by a first store into an empty target, with their distinct measurements.
SELECT granule_id, product, cycle, count(*) AS n_rows
FROM (SELECT DISTINCT ON (granule_id, beam, grp, seq) * FROM track_points) GROUP BY ALL
