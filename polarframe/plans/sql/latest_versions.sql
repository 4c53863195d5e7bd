-- Greatest zero-padded version per product.
WITH c AS (SELECT DISTINCT upper(regexp_replace(short_name, '^\s+|\s+$', '', 'g')) AS product,
                  CASE WHEN length(version_id) < 3 THEN lpad(version_id, 3, '0') ELSE version_id END AS v
           FROM collections)
SELECT product, max(v) AS latest_version, CAST(count(DISTINCT v) AS INT) AS n_versions FROM c GROUP BY 1
