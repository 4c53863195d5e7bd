-- Quality of each outline part: ring closing, date-line crossing and a reason when invalid.
WITH d AS (SELECT DISTINCT ON (region_id, part) region_id, part, coalesce(rings, []) AS rings FROM outlines),
o AS (SELECT *, CAST(len(rings) AS INT) AS n_rings, coalesce(rings[1], []) AS outer_ring FROM d),
c AS (SELECT *, len(outer_ring) > 0 AND NOT coalesce(outer_ring[1] = outer_ring[-1], false) AS was_open,
             len(outer_ring) > 1 AND coalesce(outer_ring[1] = outer_ring[-1], false) AS closed_copy FROM o),
k AS (SELECT *, CASE WHEN was_open THEN list_append(outer_ring, outer_ring[1]) ELSE outer_ring END AS closed FROM c),
r AS (SELECT *,
   CASE WHEN n_rings = 0 THEN 'no rings'
        WHEN len(outer_ring) - CASE WHEN closed_copy THEN 1 ELSE 0 END < 4 THEN 'too few vertices'
        WHEN coalesce(list_bool_or(list_transform(flatten(rings), lambda p: p.lat < -90 OR p.lat > 90)), false) THEN 'latitude out of range'
        WHEN coalesce(list_bool_or(list_transform(flatten(rings), lambda p: p.lon < -180 OR p.lon > 180)), false) THEN 'longitude out of range'
   END AS reason,
   coalesce(list_bool_or(list_transform(range(1, len(closed)), lambda i: abs(closed[i + 1].lon - closed[i].lon) > 270)), false) AS crosses
 FROM k)
SELECT region_id, part, n_rings,
  CASE WHEN n_rings > 0 THEN CAST(len(closed) AS INT) END AS n_vertices,
  CASE WHEN n_rings > 0 THEN was_open END AS was_open,
  CASE WHEN n_rings > 0 THEN crosses END AS crosses_dateline,
  reason IS NULL AS valid, reason
FROM r
