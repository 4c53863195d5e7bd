-- Track kind, pair, side and laser spot of each measurement.
WITH d AS (SELECT DISTINCT ON (granule_id, beam, grp, seq) granule_id, beam, grp, seq, sc_orient FROM track_points),
l AS (
  SELECT *,
    CASE WHEN regexp_matches(beam, '^gt[1-3][lr]$') THEN 'gt'
         WHEN regexp_matches(beam, '^profile_[0-9]+$') THEN 'profile'
         WHEN regexp_matches(beam, '^pt[0-9]+$') THEN 'pt' END AS track_kind,
    CASE WHEN regexp_matches(beam, '^gt[1-3][lr]$') THEN CAST(substr(beam, 3, 1) AS INT)
         WHEN regexp_matches(beam, '^profile_[0-9]+$') THEN CAST(regexp_extract(beam, '[0-9]+$') AS INT)
         WHEN regexp_matches(beam, '^pt[0-9]+$') THEN CAST(regexp_extract(beam, '[0-9]+$') AS INT) END AS pair,
    CASE WHEN regexp_matches(beam, '^gt[1-3][lr]$') THEN substr(beam, 4, 1) END AS side
  FROM d)
SELECT granule_id, beam, grp, seq, sc_orient, track_kind, pair, side,
  CAST(CASE WHEN track_kind = 'gt' AND sc_orient = 0 THEN 2 * (pair - 1) + CASE WHEN side = 'l' THEN 1 ELSE 2 END
       WHEN track_kind = 'gt' AND sc_orient = 1 THEN 7 - (2 * (pair - 1) + CASE WHEN side = 'l' THEN 1 ELSE 2 END)
  END AS INT) AS spot
FROM l
