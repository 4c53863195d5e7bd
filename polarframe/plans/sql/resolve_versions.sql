-- Each parsed granule's version against the product's latest collection version.
WITH n AS (SELECT DISTINCT producer_granule_id AS granule_id FROM granule_catalog),
m AS (SELECT granule_id, regexp_extract(granule_id, '(ATL\d{2})(-(\d{2}))?_(\d{14})_(\d{4})(\d{2})(\d{2})_(\d{3})_(\d{2})\..+',
                 ['p', 'x', 'hh', 'st', 'tr', 'cy', 'rg', 'rel', 'rev']) AS g FROM n),
t AS (SELECT granule_id, g.p AS product, g.rel AS version FROM m
      WHERE g.st <> '' AND TRY_CAST(substr(g.st, 13, 2) AS INT) < 60 AND try_strptime(g.st, '%Y%m%d%H%M%S') IS NOT NULL),
c AS (SELECT id, upper(regexp_replace(short_name, '^\s+|\s+$', '', 'g')) AS product,
             CASE WHEN length(version_id) < 3 THEN lpad(version_id, 3, '0') ELSE version_id END AS version FROM collections),
lv AS (SELECT product, max(version) AS latest_version FROM c GROUP BY 1),
ids AS (SELECT product, version, min(id) AS collection_id FROM c GROUP BY 1, 2)
SELECT t.granule_id, t.product, t.version, lv.latest_version,
  CASE WHEN lv.latest_version IS NOT NULL THEN t.version < lv.latest_version END AS outdated, ids.collection_id
FROM t LEFT JOIN lv USING (product) LEFT JOIN ids ON ids.product = t.product AND ids.version = t.version
