-- Tiles of at most 5 degrees from each envelope's south-west corner.
WITH v AS (SELECT region_id, unnest(flatten(rings)) AS p FROM outlines WHERE rings IS NOT NULL),
b AS (SELECT region_id, min(p.lon) AS w, min(p.lat) AS s, max(p.lon) AS e, max(p.lat) AS n FROM v GROUP BY 1
      HAVING min(p.lon) IS NOT NULL),
k AS (SELECT *, greatest(CAST(ceil((e - w) / 5) AS BIGINT), 1) AS nx, greatest(CAST(ceil((n - s) / 5) AS BIGINT), 1) AS ny
      FROM b WHERE s >= -90 AND n <= 90)
SELECT region_id, CAST(tx AS INT) AS tile_x, CAST(ty AS INT) AS tile_y, w + 5 * tx AS west, s + 5 * ty AS south,
       least(w + 5 * (tx + 1), e) AS east, least(s + 5 * (ty + 1), n) AS north
FROM k, range(nx) a(tx), range(ny) c(ty)
