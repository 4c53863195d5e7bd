-- Granule metadata on every along-track segment.
WITH c AS (SELECT DISTINCT ON (granule_id, path, "offset") * FROM granule_arrays),
v AS (SELECT granule_id, regexp_extract(path, '^([^/]+)/land_ice_segments/(.+)$', 1) AS beam,
             regexp_extract(path, '^([^/]+)/land_ice_segments/(.+)$', 2) AS var, "offset", values_f, values_i
      FROM c WHERE regexp_matches(path, '^[^/]+/land_ice_segments/.+$')),
e AS (SELECT granule_id, beam, var, "offset" + generate_subscripts(values_f, 1) - 1 AS seq, unnest(values_f) AS vf,
             NULL::BIGINT AS vi FROM v WHERE values_f IS NOT NULL
      UNION ALL
      SELECT granule_id, beam, var, "offset" + generate_subscripts(values_i, 1) - 1 AS seq, NULL::DOUBLE AS vf,
             unnest(values_i) AS vi FROM v WHERE values_f IS NULL AND values_i IS NOT NULL),
w AS (SELECT granule_id, beam, seq,
  max(CASE WHEN var = 'delta_time' THEN vf END) AS delta_time, max(CASE WHEN var = 'latitude' THEN vf END) AS latitude,
  max(CASE WHEN var = 'longitude' THEN vf END) AS longitude, max(CASE WHEN var = 'h_li' THEN vf END) AS h_li,
  max(CASE WHEN var = 'h_li_sigma' THEN vf END) AS h_li_sigma,
  max(CASE WHEN var = 'atl06_quality_summary' THEN vi END) AS atl06_quality_summary,
  max(CASE WHEN var = 'segment_id' THEN vi END) AS segment_id,
  max(CASE WHEN var = 'fit_statistics/n_fit_photons' THEN vi END) AS n_fit_photons,
  max(CASE WHEN var = 'fit_statistics/h_robust_sprd' THEN vf END) AS h_robust_sprd,
  max(CASE WHEN var = 'ground_track/x_atc' THEN vf END) AS x_atc,
  bool_or(var IN ('delta_time', 'latitude', 'longitude', 'h_li', 'h_li_sigma', 'atl06_quality_summary', 'segment_id')) AS parent
  FROM e GROUP BY ALL),
meta AS (SELECT granule_id, min(source_file) AS source_file,
  max(CASE WHEN path = 'orbit_info/rgt' AND "offset" = 0 THEN values_i[1] END) AS rgt,
  max(CASE WHEN path = 'orbit_info/cycle_number' AND "offset" = 0 THEN values_i[1] END) AS cycle_number,
  max(CASE WHEN path = 'orbit_info/sc_orient' AND "offset" = 0 THEN values_i[1] END) AS sc_orient,
  max(CASE WHEN path = 'ancillary_data/atlas_sdp_gps_epoch' AND "offset" = 0 THEN values_f[1] END) AS atlas_sdp_gps_epoch,
  max(CASE WHEN path = 'ancillary_data/data_start_utc' AND "offset" = 0 THEN values_s[1] END) AS s0,
  max(CASE WHEN path = 'ancillary_data/data_end_utc' AND "offset" = 0 THEN values_s[1] END) AS s1
  FROM c GROUP BY 1)
SELECT granule_id, beam, seq, source_file, rgt, cycle_number, sc_orient, atlas_sdp_gps_epoch,
  TRY_CAST(regexp_replace(s0, 'Z$', '') AS TIMESTAMP) AS data_start_utc,
  TRY_CAST(regexp_replace(s1, 'Z$', '') AS TIMESTAMP) AS data_end_utc, rgt * 100 + cycle_number AS gran_idx
FROM w LEFT JOIN meta USING (granule_id) WHERE parent
