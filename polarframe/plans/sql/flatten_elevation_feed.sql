-- One row per beam point of the first response record on the requested date.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM quicklook_feed),
d AS (SELECT request_id, product, rgt, cycle, list_filter(data, lambda x: x.date = date)[1] AS day FROM r WHERE data IS NOT NULL),
b AS (SELECT request_id, product, rgt, cycle, bi, day.beams[bi + 1] AS beam FROM d, range(len(day.beams)) t(bi)
      WHERE day IS NOT NULL),
p AS (SELECT *, beam.lat_lon_elev[pi + 1] AS tr FROM b, range(len(beam.lat_lon_elev)) u(pi))
SELECT request_id, product, rgt, cycle, CAST(bi AS INT) AS beam_index, CAST(pi AS INT) AS point_index,
  tr[1] AS lat, tr[2] AS lon, tr[3] AS elevation, beam.lat_lon_elev_canopy[pi + 1][3] AS canopy
FROM p
