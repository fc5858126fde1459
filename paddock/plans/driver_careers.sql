-- Seasons, starts, wins, podiums and points per driver.
WITH results_c AS (
  SELECT DISTINCT x.* FROM results x
  JOIN (SELECT raceId, max(file_date) AS d FROM results GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d), races_c AS (SELECT DISTINCT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
j AS (SELECT r.*, ra.year AS race_year FROM results_c r JOIN races_c ra ON r.raceId = ra.race_id)
SELECT driverId AS driver_id, min(race_year) AS first_season, max(race_year) AS last_season,
       count(DISTINCT raceId) AS starts, count(DISTINCT raceId) FILTER (WHERE position = 1) AS wins,
       count(DISTINCT raceId) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       CAST(sum(points) AS DOUBLE) AS total_points
FROM j GROUP BY driverId
