-- Cycles of each track that no granule in the catalog covers.
WITH n AS (SELECT DISTINCT producer_granule_id AS granule_id FROM granule_catalog),
m AS (SELECT regexp_extract(granule_id, '(ATL\d{2})(-(\d{2}))?_(\d{14})_(\d{4})(\d{2})(\d{2})_(\d{3})_(\d{2})\..+',
                 ['p', 'x', 'hh', 'st', 'tr', 'cy', 'rg', 'rel', 'rev']) AS g FROM n),
t AS (SELECT g.p AS product, TRY_CAST(g.tr AS INT) AS rgt, TRY_CAST(g.cy AS INT) AS cycle FROM m
      WHERE g.st <> '' AND TRY_CAST(substr(g.st, 13, 2) AS INT) < 60 AND try_strptime(g.st, '%Y%m%d%H%M%S') IS NOT NULL),
e AS (SELECT product, unnest(range(min(cycle), max(cycle) + 1)) AS cycle FROM t GROUP BY 1)
SELECT DISTINCT k.product, k.rgt, CAST(e.cycle AS INT) AS cycle FROM t k JOIN e ON e.product = k.product
WHERE NOT EXISTS (SELECT 1 FROM t h WHERE h.product = k.product AND h.rgt = k.rgt AND h.cycle = e.cycle)
