-- Count, sized count, total and mean size per product over each granule's latest record.
WITH l AS (
  SELECT * FROM granule_catalog
  QUALIFY row_number() OVER (PARTITION BY producer_granule_id
          ORDER BY TRY_CAST(regexp_replace(updated, 'Z$', '') AS TIMESTAMP) DESC NULLS LAST, id DESC) = 1)
SELECT regexp_extract(producer_granule_id, '^([^_-]*)', 1) AS product, count(*) AS n_granules,
  count(TRY_CAST(granule_size AS DOUBLE)) AS n_sized, sum(TRY_CAST(granule_size AS DOUBLE)) AS total_mb,
  sum(TRY_CAST(granule_size AS DOUBLE)) / nullif(count(TRY_CAST(granule_size AS DOUBLE)), 0) AS mean_mb
FROM l GROUP BY 1
