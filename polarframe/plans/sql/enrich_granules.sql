-- Fields encoded in each distinct granule name; nulls when the name does not parse.
WITH n AS (SELECT DISTINCT producer_granule_id AS granule_id FROM granule_catalog),
m AS (SELECT granule_id,
  regexp_extract(granule_id, '(ATL\d{2})(-(\d{2}))?_(\d{14})_(\d{4})(\d{2})(\d{2})_(\d{3})_(\d{2})\..+',
                 ['p', 'x', 'hh', 'st', 'tr', 'cy', 'rg', 'rel', 'rev']) AS g FROM n),
t AS (SELECT *, CASE WHEN g.st <> '' AND TRY_CAST(substr(g.st, 13, 2) AS INT) < 60
                     THEN try_strptime(g.st, '%Y%m%d%H%M%S') END AS st FROM m)
SELECT granule_id,
  CASE WHEN st IS NOT NULL THEN g.p END AS product,
  CASE WHEN st IS NOT NULL AND g.hh <> '' THEN TRY_CAST(g.hh AS INT) END AS hemisphere,
  st AS start_time,
  CASE WHEN st IS NOT NULL THEN TRY_CAST(g.tr AS INT) END AS rgt,
  CASE WHEN st IS NOT NULL THEN TRY_CAST(g.cy AS INT) END AS cycle,
  CASE WHEN st IS NOT NULL THEN TRY_CAST(g.rg AS INT) END AS region,
  CASE WHEN st IS NOT NULL THEN g.rel END AS release,
  CASE WHEN st IS NOT NULL THEN g.rev END AS revision
FROM t
