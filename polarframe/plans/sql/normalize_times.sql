-- Measurements and granules on one time axis.
WITH l AS (SELECT * FROM granule_catalog QUALIFY row_number() OVER (PARTITION BY producer_granule_id
             ORDER BY TRY_CAST(regexp_replace(updated, 'Z$', '') AS TIMESTAMP) DESC NULLS LAST, id DESC) = 1)
SELECT DISTINCT 'point' AS kind, granule_id, beam, grp, seq,
  TIMESTAMP '2018-01-01 00:00:00' + to_microseconds(CAST(round(delta_time * 1e6) AS BIGINT)) AS ts
FROM track_points WHERE delta_time IS NOT NULL AND NOT isnan(delta_time)
UNION ALL
SELECT 'granule', producer_granule_id, NULL, NULL, NULL,
  CASE WHEN regexp_matches(time_start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$')
       THEN TRY_CAST(regexp_replace(time_start, 'Z$', '') AS TIMESTAMP) END
FROM l WHERE TRY_CAST(regexp_replace(time_start, 'Z$', '') AS TIMESTAMP) IS NOT NULL
  AND regexp_matches(time_start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$')
