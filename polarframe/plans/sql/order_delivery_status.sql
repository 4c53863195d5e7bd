-- Delivered granule files per order by status, bytes and distinct granules.
WITH f AS (SELECT DISTINCT ON (file_path) *,
             regexp_replace(regexp_extract(file_path, '[^/]*$'), '^processed_', '') AS name FROM delivered_files)
SELECT order_id, count(*) AS n_files,
  CAST(sum(CASE WHEN status = 'complete' THEN 1 ELSE 0 END) AS BIGINT) AS n_complete,
  CAST(sum(CASE WHEN status = 'partial' THEN 1 ELSE 0 END) AS BIGINT) AS n_partial,
  CAST(sum(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS n_failed,
  CAST(sum(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_no_status,
  CAST(sum(bytes) AS BIGINT) AS total_bytes, count(DISTINCT name) AS n_granules
FROM f WHERE regexp_matches(name, '^ATL[0-9]{2}') GROUP BY 1
