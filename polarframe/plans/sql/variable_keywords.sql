-- Group names at any depth and the number of distinct paths holding each.
WITH p AS (SELECT DISTINCT path FROM granule_arrays),
g AS (SELECT DISTINCT path, unnest(string_split(path, '/')[1:-2]) AS keyword FROM p)
SELECT keyword, count(*) AS n_paths FROM g GROUP BY 1
