-- Data and bucket URLs of each granule.
WITH l AS (SELECT producer_granule_id AS granule_id, unnest(links) AS k FROM granule_catalog)
SELECT DISTINCT granule_id, 'data' AS kind, k.href AS url FROM l
WHERE ends_with(k.rel, 'data#') AND k.type IN ('application/x-hdf5', 'application/x-hdfeos')
UNION
SELECT DISTINCT granule_id, 's3' AS kind, k.href AS url FROM l
WHERE starts_with(k.href, 's3') AND (ends_with(k.href, '.h5') OR ends_with(k.href, 'nc'))
