-- ATL06 paths of the wanted names under the wanted beams and group keyword.
WITH p AS (SELECT DISTINCT path, string_split(path, '/') AS parts FROM granule_arrays WHERE starts_with(granule_id, 'ATL06'))
SELECT path, parts[-1] AS name FROM p
WHERE parts[-1] IN ('h_li', 'latitude', 'longitude')
  AND list_has_any(parts[1:-2], ['gt1l', 'gt2l']) AND list_has_any(parts[1:-2], ['land_ice_segments'])
