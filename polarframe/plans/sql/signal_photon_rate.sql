-- Share of land-ice signal photons per granule and beam.
WITH d AS (SELECT DISTINCT ON (granule_id, beam, grp, seq) * FROM track_points WHERE signal_conf IS NOT NULL)
SELECT granule_id, beam, count(*) AS n_photons,
       CAST(sum(CASE WHEN len(signal_conf) >= 4 AND signal_conf[4] >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS n_signal,
       sum(CASE WHEN len(signal_conf) >= 4 AND signal_conf[4] >= 3 THEN 1 ELSE 0 END) / count(*) AS rate
FROM d GROUP BY ALL
