-- Distinct cycles and tracks per product over names that parse.
WITH n AS (SELECT DISTINCT producer_granule_id AS granule_id FROM granule_catalog),
m AS (SELECT regexp_extract(granule_id, '(ATL\d{2})(-(\d{2}))?_(\d{14})_(\d{4})(\d{2})(\d{2})_(\d{3})_(\d{2})\..+',
                 ['p', 'x', 'hh', 'st', 'tr', 'cy', 'rg', 'rel', 'rev']) AS g FROM n),
t AS (SELECT g.p AS product, TRY_CAST(g.tr AS INT) AS rgt, TRY_CAST(g.cy AS INT) AS cycle FROM m
      WHERE g.st <> '' AND TRY_CAST(substr(g.st, 13, 2) AS INT) < 60 AND try_strptime(g.st, '%Y%m%d%H%M%S') IS NOT NULL)
SELECT product, list_sort(list(DISTINCT cycle)) AS cycles, list_sort(list(DISTINCT rgt)) AS tracks,
       count(*) AS n_granules FROM t GROUP BY 1
