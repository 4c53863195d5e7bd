-- One cleaned row per measurement: NaN and fill values as nulls, with its UTC time.
SELECT granule_id, product, rgt, cycle, sc_orient, beam, grp, seq,
  CASE WHEN NOT isnan(delta_time) THEN delta_time END AS delta_time,
  CASE WHEN NOT isnan(delta_time) THEN TIMESTAMP '2018-01-01 00:00:00' + to_microseconds(CAST(round(delta_time * 1e6) AS BIGINT)) END AS ts,
  CASE WHEN NOT isnan(lon) THEN lon END AS lon, CASE WHEN NOT isnan(lat) THEN lat END AS lat,
  CASE WHEN NOT isnan(h) AND abs(h) < 1e38 THEN h END AS h, quality, signal_conf
FROM (SELECT DISTINCT ON (granule_id, beam, grp, seq) * FROM track_points)
