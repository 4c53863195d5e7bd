-- Typed collection metadata, one row per concept id.
SELECT id AS concept_id, upper(regexp_replace(short_name, '^\s+|\s+$', '', 'g')) AS product,
  CASE WHEN length(version_id) < 3 THEN lpad(version_id, 3, '0') ELSE version_id END AS version,
  title, TRY_CAST(regexp_replace(time_start, 'Z$', '') AS TIMESTAMP) AS time_start, coordinate_system, summary,
  orbit_parameters
FROM (SELECT DISTINCT ON (id) * FROM collections)
