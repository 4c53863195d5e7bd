-- Rows of cycles 10 to 12 on tracks 1200 to 1387, repeats kept.
SELECT * FROM track_points WHERE cycle IN (10, 11, 12) AND rgt BETWEEN 1200 AND 1387
