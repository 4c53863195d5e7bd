-- Each variable name with its paths and the number of files carrying it.
WITH v AS (SELECT DISTINCT granule_id, path, regexp_extract(path, '[^/]*$') AS name FROM granule_arrays)
SELECT name, list_sort(list(DISTINCT path)) AS paths, CAST(count(DISTINCT path) AS INT) AS n_paths,
       count(DISTINCT granule_id) AS n_files FROM v GROUP BY 1
