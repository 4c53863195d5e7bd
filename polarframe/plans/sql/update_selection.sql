-- The selection plus fit-statistics photon counts, minus gt2l latitudes.
WITH p AS (SELECT DISTINCT path, string_split(path, '/') AS parts FROM granule_arrays WHERE starts_with(granule_id, 'ATL06')),
s AS (SELECT path, parts[-1] AS name, parts FROM p
      WHERE (parts[-1] IN ('h_li', 'latitude', 'longitude')
             AND list_has_any(parts[1:-2], ['gt1l', 'gt2l']) AND list_has_any(parts[1:-2], ['land_ice_segments']))
         OR (parts[-1] = 'n_fit_photons' AND list_has_any(parts[1:-2], ['fit_statistics'])))
SELECT path, name FROM s WHERE NOT (name = 'latitude' AND list_has_any(parts[1:-2], ['gt2l']))
