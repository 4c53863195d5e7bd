-- Profiles and measurements within 25 km and 3 days, brute force over all pairs.
WITH p AS (SELECT DISTINCT ON (_id) * FROM float_profiles),
c AS (SELECT _id AS profile_id,
        CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$')
             THEN TRY_CAST(regexp_replace(timestamp, 'Z$', '') AS TIMESTAMP) END AS date,
        geolocation.coordinates AS co, geolocation.coordinates[2] AS lat, geolocation.coordinates[1] AS lon, data_info[1] AS names, data FROM p),
g AS (SELECT * FROM c WHERE date IS NOT NULL AND co IS NOT NULL AND len(co) = 2 AND names IS NOT NULL
        AND len(names) = len(data) AND NOT coalesce(list_bool_or(list_transform(data, lambda a: a IS NULL OR len(a) <> len(data[1]))), false)),
lv AS (SELECT g.* EXCLUDE (lat, lon), l FROM g, range(coalesce(len(data[1]), 0)) t(l)),
v AS (SELECT profile_id, CAST(l AS INT) AS level, co[2] AS lat, co[1] AS lon, date,
   TRY_CAST(data[list_position(names, 'pressure')][l + 1] AS DOUBLE) AS pressure,
   TRY_CAST(data[list_position(names, 'temperature')][l + 1] AS DOUBLE) AS temperature,
   TRY_CAST(data[list_position(names, 'temperature_argoqc')][l + 1] AS DOUBLE) AS tq,
   TRY_CAST(data[list_position(names, 'salinity')][l + 1] AS DOUBLE) AS salinity,
   TRY_CAST(data[list_position(names, 'salinity_argoqc')][l + 1] AS DOUBLE) AS sq,
   TRY_CAST(data[list_position(names, 'doxy')][l + 1] AS DOUBLE) AS doxy,
   TRY_CAST(data[list_position(names, 'doxy_argoqc')][l + 1] AS DOUBLE) AS dq,
   TRY_CAST(data[list_position(names, 'chla')][l + 1] AS DOUBLE) AS chla,
   TRY_CAST(data[list_position(names, 'chla_argoqc')][l + 1] AS DOUBLE) AS cq,
   TRY_CAST(data[list_position(names, 'down_irradiance412')][l + 1] AS DOUBLE) AS down_irradiance412,
   TRY_CAST(data[list_position(names, 'down_irradiance412_argoqc')][l + 1] AS DOUBLE) AS iq,
   TRY_CAST(data[list_position(names, 'nitrate')][l + 1] AS DOUBLE) AS nitrate,
   TRY_CAST(data[list_position(names, 'nitrate_argoqc')][l + 1] AS DOUBLE) AS nq
 FROM lv),
levels AS (SELECT profile_id, level, lat, lon, date, pressure,
   temperature, CASE WHEN tq = floor(tq) THEN CAST(tq AS INT) END AS temperature_argoqc,
   salinity, CASE WHEN sq = floor(sq) THEN CAST(sq AS INT) END AS salinity_argoqc,
   doxy, CASE WHEN dq = floor(dq) THEN CAST(dq AS INT) END AS doxy_argoqc,
   chla, CASE WHEN cq = floor(cq) THEN CAST(cq AS INT) END AS chla_argoqc,
   down_irradiance412, CASE WHEN iq = floor(iq) THEN CAST(iq AS INT) END AS down_irradiance412_argoqc,
   nitrate, CASE WHEN nq = floor(nq) THEN CAST(nq AS INT) END AS nitrate_argoqc
 FROM v)
, pts AS (SELECT DISTINCT ON (granule_id, beam, grp, seq) granule_id, lon, lat, delta_time FROM track_points
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND delta_time IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat) AND NOT isnan(delta_time)),
pr AS (SELECT profile_id, lon, lat, epoch_us(date) / 1e6 - 1514764800 AS t FROM g),
pairs AS (SELECT pr.profile_id, pts.granule_id,
  2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0, pow(sin(radians(pr.lat - pts.lat) / 2), 2)
     + cos(radians(pts.lat)) * cos(radians(pr.lat)) * pow(sin(radians(pr.lon - pts.lon) / 2), 2))))) AS km,
  abs(pts.delta_time - pr.t) AS dt
  FROM pts, pr)
SELECT profile_id, granule_id, count(*) AS n_points, min(km) AS min_km FROM pairs
WHERE km <= 25 AND dt <= 259200 GROUP BY ALL
