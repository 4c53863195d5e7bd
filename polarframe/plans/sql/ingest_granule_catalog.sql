-- Typed granules from each name's latest record whose start time parses.
WITH ok AS (
  SELECT * FROM granule_catalog
  WHERE regexp_matches(time_start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$')
    AND TRY_CAST(regexp_replace(time_start, 'Z$', '') AS TIMESTAMP) IS NOT NULL),
l AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY producer_granule_id
        ORDER BY TRY_CAST(regexp_replace(updated, 'Z$', '') AS TIMESTAMP) DESC NULLS LAST, id DESC) = 1),
lat AS (SELECT producer_granule_id, min(v) AS min_lat, max(v) AS max_lat FROM (
   SELECT producer_granule_id, TRY_CAST(unnest(list_filter(string_split_regex(trim(s), '\s+'), lambda x, i: i % 2 = 1)) AS DOUBLE) AS v
   FROM (SELECT producer_granule_id, unnest(flatten(polygons)) AS s FROM l)) GROUP BY 1)
SELECT l.producer_granule_id AS granule_id, id AS concept_id, collection_concept_id AS collection_id,
  TRY_CAST(regexp_replace(time_start, 'Z$', '') AS TIMESTAMP) AS time_start,
  CASE WHEN regexp_matches(time_end, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$')
       THEN TRY_CAST(regexp_replace(time_end, 'Z$', '') AS TIMESTAMP) END AS time_end,
  TRY_CAST(regexp_replace(updated, 'Z$', '') AS TIMESTAMP) AS updated,
  TRY_CAST(granule_size AS DOUBLE) AS size_mb, lat.min_lat, lat.max_lat, CAST(len(links) AS INT) AS n_links
FROM l LEFT JOIN lat USING (producer_granule_id)
