-- Catalog granules without a complete delivered file, with their delivery attempts.
WITH f AS (SELECT DISTINCT ON (file_path) *,
             regexp_replace(regexp_extract(file_path, '[^/]*$'), '^processed_', '') AS name FROM delivered_files),
h AS (SELECT DISTINCT producer_granule_id AS granule_id FROM granule_catalog)
SELECT granule_id, (SELECT count(DISTINCT file_path) FROM f WHERE f.name = h.granule_id) AS n_attempts
FROM h WHERE granule_id NOT IN (SELECT name FROM f WHERE status = 'complete')
