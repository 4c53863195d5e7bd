-- Mean ATL06 height per cycle, laser spot and half-degree cell in the order window.
WITH p AS (
  SELECT DISTINCT ON (granule_id, beam, grp, seq) *,
         TIMESTAMP '2018-01-01 00:00:00' + to_microseconds(CAST(round(delta_time * 1e6) AS BIGINT)) AS ts
  FROM track_points
  WHERE product = 'ATL06' AND lat BETWEEN 65 AND 72 AND lon BETWEEN -55 AND -45
    AND delta_time IS NOT NULL AND NOT isnan(delta_time)
    AND h IS NOT NULL AND NOT isnan(h) AND abs(h) < 1e38
), s AS (
  SELECT *, CASE WHEN regexp_matches(beam, '^gt[1-3][lr]$') THEN
           2 * (CAST(substr(beam, 3, 1) AS INT) - 1) + CASE WHEN substr(beam, 4, 1) = 'l' THEN 1 ELSE 2 END END AS k
  FROM p WHERE ts BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2023-12-31 23:59:59'
), t AS (
  SELECT *, CASE WHEN sc_orient = 0 THEN k WHEN sc_orient = 1 THEN 7 - k END AS spot FROM s
)
SELECT cycle, CAST(spot AS INT) AS spot, CAST(floor(lon * 2) AS BIGINT) AS cx, CAST(floor(lat * 2) AS BIGINT) AS cy,
       avg(h) AS mean_h, count(*) AS n
FROM t WHERE spot IS NOT NULL
GROUP BY ALL
