-- Envelope of each outline over all parts and rings.
WITH v AS (SELECT region_id, unnest(flatten(rings)) AS p FROM outlines WHERE rings IS NOT NULL)
SELECT region_id, min(p.lon) AS w, min(p.lat) AS s, max(p.lon) AS e, max(p.lat) AS n FROM v GROUP BY 1
HAVING min(p.lon) IS NOT NULL
