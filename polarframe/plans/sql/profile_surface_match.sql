-- Sea-ice and ocean heights within 25 km and 3 days of a profile, with its uppermost temperature; brute force over all pairs.
WITH p AS (SELECT DISTINCT ON (_id) * FROM float_profiles),
c AS (SELECT _id AS profile_id,
        CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$')
             THEN TRY_CAST(regexp_replace(timestamp, 'Z$', '') AS TIMESTAMP) END AS date,
        geolocation.coordinates AS co, geolocation.coordinates[2] AS lat, geolocation.coordinates[1] AS lon, data_info[1] AS names, data FROM p),
g AS (SELECT * FROM c WHERE date IS NOT NULL AND co IS NOT NULL AND len(co) = 2 AND names IS NOT NULL
        AND len(names) = len(data) AND NOT coalesce(list_bool_or(list_transform(data, lambda a: a IS NULL OR len(a) <> len(data[1]))), false)),
lv AS (SELECT profile_id, l,
   TRY_CAST(data[list_position(names, 'pressure')][l + 1] AS DOUBLE) AS pressure,
   TRY_CAST(data[list_position(names, 'temperature')][l + 1] AS DOUBLE) AS temperature
 FROM g, range(coalesce(len(data[1]), 0)) t(l)),
surface AS (SELECT DISTINCT ON (profile_id) profile_id, pressure AS surface_pressure, temperature AS surface_temperature
  FROM lv WHERE pressure IS NOT NULL AND temperature IS NOT NULL ORDER BY profile_id, pressure, l),
measured AS (SELECT granule_id, beam, grp, seq, product, signal_conf, h, lon, lat, delta_time FROM track_points
  UNION ALL SELECT granule_id, beam, grp, seq, product, signal_conf, h, lon, lat, delta_time FROM pass_points),
pts AS (SELECT DISTINCT ON (granule_id, beam, grp, seq) * FROM measured
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND delta_time IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat) AND NOT isnan(delta_time)
  AND h IS NOT NULL AND NOT isnan(h) AND abs(h) < 1e38
  AND (product IN ('ATL07', 'ATL12') OR (product = 'ATL03' AND signal_conf[2] >= 3))),
pr AS (SELECT profile_id, lon, lat, epoch_us(date) / 1e6 - 1514764800 AS t FROM g),
pairs AS (SELECT pr.profile_id, pts.granule_id, pts.product, pts.h,
  2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0, pow(sin(radians(pr.lat - pts.lat) / 2), 2)
     + cos(radians(pts.lat)) * cos(radians(pr.lat)) * pow(sin(radians(pr.lon - pts.lon) / 2), 2))))) AS km,
  abs(pts.delta_time - pr.t) AS dt
  FROM pts, pr)
SELECT profile_id, granule_id, min(product) AS product, count(*) AS n_points, avg(h) AS mean_h, min(km) AS min_km,
  any_value(surface_pressure) AS surface_pressure, any_value(surface_temperature) AS surface_temperature
FROM pairs LEFT JOIN surface USING (profile_id) WHERE km <= 25 AND dt <= 259200 GROUP BY profile_id, granule_id
