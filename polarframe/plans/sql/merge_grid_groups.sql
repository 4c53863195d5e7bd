-- Height-change groups aligned on equal coordinates, cells of either group kept.
WITH c AS (SELECT DISTINCT ON (granule_id, path, "offset") *, regexp_extract(path, '^(.*)/([^/]+)$', 1) AS grp,
                  regexp_extract(path, '^(.*)/([^/]+)$', 2) AS var FROM granule_arrays),
gg AS (SELECT DISTINCT granule_id, grp FROM c WHERE dims = ['y', 'x'] AND grp <> ''),
ax AS (SELECT c.granule_id, c.grp, var, "offset" + generate_subscripts(values_f, 1) - 1 AS k, unnest(values_f) AS v
       FROM c JOIN gg USING (granule_id, grp) WHERE var IN ('x', 'y')),
dims AS (SELECT c.granule_id, c.grp, max(CASE WHEN var = 'x' THEN shape[1] END) AS nx, max(CASE WHEN var = 'y' THEN shape[1] END) AS ny
         FROM c JOIN gg USING (granule_id, grp) WHERE var IN ('x', 'y') GROUP BY ALL),
lat AS (SELECT granule_id, grp, ix, iy FROM dims, range(nx) a(ix), range(ny) b(iy)),
vals AS (SELECT granule_id, grp, var, "offset" + (generate_subscripts(values_f, 1) - 1) // shape[2] AS iy,
                (generate_subscripts(values_f, 1) - 1) % shape[2] AS ix, unnest(values_f) AS v
         FROM c WHERE dims = ['y', 'x'] AND var IN ('dhdt', 'cell_area')),
wv AS (SELECT granule_id, grp, ix, iy, max(CASE WHEN var = 'dhdt' THEN v END) AS dhdt,
              max(CASE WHEN var = 'cell_area' THEN v END) AS cell_area FROM vals GROUP BY ALL),
cells AS (SELECT lat.granule_id, lat.grp, lat.ix, lat.iy, xs.v AS x, ys.v AS y,
   CASE WHEN wv.dhdt > -9999 THEN wv.dhdt END AS dhdt, CASE WHEN wv.cell_area > -9999 THEN wv.cell_area END AS cell_area
 FROM lat LEFT JOIN (SELECT granule_id, grp, k, max(v) AS v FROM ax WHERE var = 'x' GROUP BY ALL) xs
        ON xs.granule_id = lat.granule_id AND xs.grp = lat.grp AND xs.k = lat.ix
      LEFT JOIN (SELECT granule_id, grp, k, max(v) AS v FROM ax WHERE var = 'y' GROUP BY ALL) ys
        ON ys.granule_id = lat.granule_id AND ys.grp = lat.grp AND ys.k = lat.iy
      LEFT JOIN wv ON wv.granule_id = lat.granule_id AND wv.grp = lat.grp AND wv.ix = lat.ix AND wv.iy = lat.iy)
, a AS (SELECT granule_id, x, y, dhdt, cell_area FROM cells WHERE grp = 'dhdt_lag1'),
b AS (SELECT granule_id, x, y, dhdt FROM cells WHERE grp = 'dhdt_lag4')
SELECT coalesce(a.granule_id, b.granule_id) AS granule_id, coalesce(a.x, b.x) AS x, coalesce(a.y, b.y) AS y,
  a.dhdt AS dhdt_lag1, b.dhdt AS dhdt_lag4, a.cell_area
FROM a FULL OUTER JOIN b ON a.granule_id = b.granule_id AND a.x = b.x AND a.y = b.y
