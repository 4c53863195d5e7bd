-- Change of mean good ATL06 height between consecutive observed cycles per half-degree cell.
WITH d AS (SELECT DISTINCT ON (granule_id, beam, grp, seq) * FROM track_points
  WHERE product = 'ATL06' AND quality = 0 AND lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
    AND h IS NOT NULL AND NOT isnan(h) AND abs(h) < 1e38),
c AS (SELECT CAST(floor(lon / 0.5) AS BIGINT) AS cx, CAST(floor(lat / 0.5) AS BIGINT) AS cy, cycle,
             avg(h) AS m, count(*) AS n FROM d GROUP BY ALL),
w AS (SELECT cx, cy, cycle AS cycle_from, lead(cycle) OVER (PARTITION BY cx, cy ORDER BY cycle) AS cycle_to,
             lead(m) OVER (PARTITION BY cx, cy ORDER BY cycle) - m AS dh, n AS n_from,
             lead(n) OVER (PARTITION BY cx, cy ORDER BY cycle) AS n_to FROM c)
SELECT * FROM w WHERE cycle_to IS NOT NULL
