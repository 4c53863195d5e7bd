-- Granule names matching either wildcard pattern; the first match wins.
SELECT granule_id, CASE WHEN a THEN 1 ELSE 2 END AS matched_by FROM (
  SELECT DISTINCT producer_granule_id AS granule_id,
    regexp_full_match(producer_granule_id, 'ATL06_.{14}_.{4}10.{2}_006_.*') AS a,
    regexp_full_match(producer_granule_id, 'ATL03_2021.*') AS b
  FROM granule_catalog) WHERE a OR b
