-- Measurements inside or on an L-shaped ring, by counting edge crossings (even-odd rule).
WITH ring(i, x, y) AS (VALUES (1, -54.0, 66.0), (2, -46.0, 66.0), (3, -46.0, 72.0), (4, -50.0, 72.0),
                              (5, -50.0, 69.0), (6, -54.0, 69.0), (7, -54.0, 66.0)),
e AS (SELECT a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2 FROM ring a JOIN ring b ON b.i = a.i + 1),
p AS (SELECT DISTINCT granule_id, beam, grp, seq, lon, lat FROM track_points WHERE lon IS NOT NULL AND lat IS NOT NULL),
t AS (SELECT p.granule_id, p.beam, p.grp, p.seq, p.lon, p.lat,
        sum(CASE WHEN (y1 <= lat AND lat < y2 AND (x2 - x1) * (lat - y1) - (lon - x1) * (y2 - y1) > 0)
                   OR (y2 <= lat AND lat < y1 AND (x2 - x1) * (lat - y1) - (lon - x1) * (y2 - y1) < 0) THEN 1 ELSE 0 END) AS c,
        bool_or((x2 - x1) * (lat - y1) - (lon - x1) * (y2 - y1) = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)
                AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
      FROM p, e GROUP BY ALL)
SELECT granule_id, beam, grp, seq, lon, lat FROM t WHERE on_edge OR c % 2 = 1
