-- Delivered files with product, version and an error for non-granule files or mixed orders.
WITH f AS (SELECT DISTINCT ON (file_path) file_path, order_id, bytes,
             regexp_replace(regexp_extract(file_path, '[^/]*$'), '^processed_', '') AS name FROM delivered_files),
p AS (SELECT *, nullif(regexp_extract(name, '^ATL[0-9]{2}'), '') AS product,
             nullif(regexp_extract(name, '_([0-9]{3})_[0-9]{2}\.h5$', 1), '') AS version FROM f),
o AS (SELECT order_id, count(DISTINCT product) AS np FROM p WHERE product IS NOT NULL GROUP BY 1)
SELECT file_path, p.order_id, bytes, product, version,
  CASE WHEN product IS NULL THEN 'not a granule' WHEN np > 1 THEN 'mixed products' END AS error
FROM p LEFT JOIN o USING (order_id)
