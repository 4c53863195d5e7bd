-- Granules in the last two cycle numbers of each product.
WITH n AS (SELECT DISTINCT producer_granule_id AS granule_id FROM granule_catalog),
m AS (SELECT granule_id, regexp_extract(granule_id, '(ATL\d{2})(-(\d{2}))?_(\d{14})_(\d{4})(\d{2})(\d{2})_(\d{3})_(\d{2})\..+',
                 ['p', 'x', 'hh', 'st', 'tr', 'cy', 'rg', 'rel', 'rev']) AS g FROM n),
t AS (SELECT granule_id, g.p AS product, TRY_CAST(g.cy AS INT) AS cycle FROM m
      WHERE g.st <> '' AND TRY_CAST(substr(g.st, 13, 2) AS INT) < 60 AND try_strptime(g.st, '%Y%m%d%H%M%S') IS NOT NULL),
s AS (SELECT product, max(cycle) AS mx, count(DISTINCT cycle) AS d FROM t GROUP BY 1)
SELECT granule_id, product, cycle FROM t JOIN s USING (product) WHERE d < 2 OR cycle > mx - 2
