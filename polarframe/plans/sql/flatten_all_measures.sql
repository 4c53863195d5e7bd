-- Every measure of each well-formed profile, one row per level; profile rules as in flatten_profiles.
WITH p AS (SELECT DISTINCT ON (_id) * FROM float_profiles),
g AS (SELECT _id AS profile_id, data, data_info[1] AS names, data_info[2] AS units FROM p
  WHERE regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$')
    AND TRY_CAST(regexp_replace(timestamp, 'Z$', '') AS TIMESTAMP) IS NOT NULL
    AND len(geolocation.coordinates) = 2 AND data_info[1] IS NOT NULL AND len(data_info[1]) = len(data)
    AND NOT coalesce(list_bool_or(list_transform(data, lambda a: a IS NULL OR len(a) <> len(data[1]))), false)),
m AS (SELECT *, unnest(names) AS measure, generate_subscripts(names, 1) AS place FROM g),
l AS (SELECT *, unnest(range(len(data[1]))) AS step FROM m
  WHERE measure IS NOT NULL AND NOT ends_with(measure, '_argoqc') AND list_position(names, measure) = place),
r AS (SELECT profile_id, step::INT AS level, measure, TRY_CAST(data[place][step + 1] AS DOUBLE) AS value,
  TRY_CAST(data[list_position(names, measure || '_argoqc')][step + 1] AS INT) AS qc,
  nullif(units[place], '') AS unit, TRY_CAST(data[list_position(names, 'pressure')][step + 1] AS DOUBLE) AS pressure FROM l)
SELECT * FROM r WHERE value IS NOT NULL OR qc IS NOT NULL
