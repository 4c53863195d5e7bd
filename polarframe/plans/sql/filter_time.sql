-- Measurements of 2020 on the mission time axis, rounded to the microsecond.
SELECT * FROM (
  SELECT DISTINCT granule_id, beam, grp, seq,
         TIMESTAMP '2018-01-01 00:00:00' + to_microseconds(CAST(round(delta_time * 1e6) AS BIGINT)) AS ts
  FROM track_points WHERE delta_time IS NOT NULL AND NOT isnan(delta_time)
) WHERE ts BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2020-12-31 23:59:59'
