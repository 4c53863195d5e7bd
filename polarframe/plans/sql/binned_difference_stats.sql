-- Box-plot statistics of height differences per 500 m model band after a 100 m outlier cut.
WITH g AS (SELECT (max(x) - min(x)) / (max(ix) - min(ix)) AS dx, (max(y) - min(y)) / (max(iy) - min(iy)) AS dy,
                  min(ix) AS i0, max(ix) AS i1, min(iy) AS j0, max(iy) AS j1,
                  min(CASE WHEN ix = 0 THEN x END) AS x0, min(CASE WHEN iy = 0 THEN y END) AS y0 FROM dem_cells),
z AS (SELECT ix, iy, avg(CASE WHEN z IS NOT NULL AND NOT isnan(z) AND z > -9999 THEN z END) AS dem_z FROM dem_cells GROUP BY 1, 2),
p AS (SELECT DISTINCT ON (granule_id, beam, grp, seq) granule_id, beam, grp, seq, lon, lat, h FROM track_points
      WHERE product IN ('ATL03', 'ATL06', 'ATL08') AND lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
        AND h IS NOT NULL AND NOT isnan(h) AND abs(h) < 1e38),
q AS (SELECT p.*, CAST(floor((lon - x0) / dx + 0.5) AS BIGINT) AS ix, CAST(floor((lat - y0) / dy + 0.5) AS BIGINT) AS iy,
             i0, i1, j0, j1 FROM p, g)
, s AS (SELECT h - z.dem_z AS z_diff, CAST(ceil(z.dem_z / 500) AS INT) AS band
        FROM q JOIN z ON z.ix = q.ix AND z.iy = q.iy
        WHERE q.ix BETWEEN i0 AND i1 AND q.iy BETWEEN j0 AND j1 AND z.dem_z IS NOT NULL AND abs(h - z.dem_z) <= 100),
b AS (SELECT band, count(*) AS n, quantile_cont(z_diff, 0.25) AS q1, quantile_cont(z_diff, 0.5) AS median,
             quantile_cont(z_diff, 0.75) AS q3 FROM s WHERE band BETWEEN 1 AND 10 GROUP BY 1)
SELECT b.band, n, q1, median, q3,
  (SELECT min(z_diff) FROM s WHERE s.band = b.band AND z_diff >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  (SELECT max(z_diff) FROM s WHERE s.band = b.band AND z_diff <= q3 + 1.5 * (q3 - q1)) AS whisker_high
FROM b
