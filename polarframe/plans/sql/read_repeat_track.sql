-- One row per repeat-track reference point and cycle of each pair track.
WITH c AS (SELECT DISTINCT ON (granule_id, path, "offset") *, regexp_extract(path, '^(pt[0-9]+)/', 1) AS pair,
                  regexp_extract(path, '[^/]*$') AS var FROM granule_arrays
           WHERE starts_with(granule_id, 'ATL11') AND regexp_matches(path, '^pt[0-9]+/')),
sh AS (SELECT granule_id, pair, max(shape[1]) AS n, max(shape[2]) AS nc FROM c WHERE var = 'h_corr' GROUP BY ALL),
lat AS (SELECT granule_id, pair, i, j FROM sh, range(n) a(i), range(nc) b(j)),
m AS (SELECT granule_id, pair, var, "offset", shape[2] AS nc, unnest(values_f) AS v, generate_subscripts(values_f, 1) - 1 AS k
      FROM c WHERE var IN ('h_corr', 'delta_time')),
mm AS (SELECT granule_id, pair, "offset" + k // nc AS i, k % nc AS j,
              max(CASE WHEN var = 'h_corr' THEN v END) AS h, max(CASE WHEN var = 'delta_time' THEN v END) AS t FROM m GROUP BY ALL),
p1 AS (SELECT granule_id, pair, var, "offset" + generate_subscripts(coalesce(values_f, []), 1) - 1 AS i,
              unnest(coalesce(values_f, [])) AS vf FROM c WHERE var IN ('latitude', 'longitude')),
p2 AS (SELECT granule_id, pair, "offset" + generate_subscripts(values_i, 1) - 1 AS i, unnest(values_i) AS ref_pt
       FROM c WHERE var = 'ref_pt'),
pts AS (SELECT granule_id, pair, i, max(CASE WHEN var = 'latitude' THEN vf END) AS latitude,
               max(CASE WHEN var = 'longitude' THEN vf END) AS longitude FROM p1 GROUP BY ALL),
cyc AS (SELECT granule_id, pair, "offset" + generate_subscripts(values_i, 1) - 1 AS j, unnest(values_i) AS cycle_number
        FROM c WHERE var = 'cycle_number')
SELECT lat.granule_id, lat.pair, p2.ref_pt, cyc.cycle_number,
  CASE WHEN abs(latitude) < 1e38 OR CAST(latitude AS VARCHAR) ILIKE '%nan%' THEN latitude END AS latitude,
  CASE WHEN abs(longitude) < 1e38 OR CAST(longitude AS VARCHAR) ILIKE '%nan%' THEN longitude END AS longitude,
  CASE WHEN abs(h) < 1e38 OR CAST(h AS VARCHAR) ILIKE '%nan%' THEN h END AS h_corr,
  CASE WHEN abs(t) < 1e38 OR CAST(t AS VARCHAR) ILIKE '%nan%' THEN t END AS delta_time
FROM lat LEFT JOIN pts USING (granule_id, pair, i) LEFT JOIN p2 USING (granule_id, pair, i)
  LEFT JOIN cyc USING (granule_id, pair, j) LEFT JOIN mm USING (granule_id, pair, i, j)
