-- Photons with land-ice signal confidence of at least 3.
SELECT DISTINCT granule_id, beam, grp, seq, signal_conf[4] AS conf FROM track_points
WHERE signal_conf IS NOT NULL AND len(signal_conf) >= 4 AND signal_conf[4] >= 3
