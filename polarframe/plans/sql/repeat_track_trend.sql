-- Least-squares height trend (m/yr) per repeat-track reference point over at least 3 cycles.
WITH c AS (SELECT DISTINCT ON (granule_id, path, "offset") *, regexp_extract(path, '^(pt[0-9]+)/', 1) AS pair,
                  regexp_extract(path, '[^/]*$') AS var FROM granule_arrays
           WHERE starts_with(granule_id, 'ATL11') AND regexp_matches(path, '^pt[0-9]+/')),
m AS (SELECT granule_id, pair, var, "offset", shape[2] AS nc, unnest(values_f) AS v, generate_subscripts(values_f, 1) - 1 AS k
      FROM c WHERE var IN ('h_corr', 'delta_time')),
mm AS (SELECT granule_id, pair, "offset" + k // nc AS i, k % nc AS j,
              max(CASE WHEN var = 'h_corr' AND abs(v) < 1e38 THEN v END) AS h,
              max(CASE WHEN var = 'delta_time' AND abs(v) < 1e38 THEN v END) AS t FROM m GROUP BY ALL),
rp AS (SELECT granule_id, pair, "offset" + generate_subscripts(values_i, 1) - 1 AS i, unnest(values_i) AS ref_pt
       FROM c WHERE var = 'ref_pt'),
x AS (SELECT rp.granule_id, rp.pair, rp.ref_pt, h, t / 31557600.0 AS t FROM mm JOIN rp USING (granule_id, pair, i)
      WHERE h IS NOT NULL AND t IS NOT NULL)
SELECT granule_id, pair, ref_pt, count(*) AS n_cycles, regr_slope(h, t) AS dhdt, avg(h) AS h_mean
FROM x GROUP BY ALL HAVING count(*) >= 3
