-- Running championship points after each round.
WITH results_c AS (
  SELECT DISTINCT x.* FROM results x
  JOIN (SELECT raceId, max(file_date) AS d FROM results GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d), races_c AS (SELECT DISTINCT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
pr AS (
  SELECT ra.year AS race_year, r.driverId AS driver_id, ra.round, CAST(sum(r.points) AS DOUBLE) AS round_points
  FROM results_c r JOIN races_c ra ON r.raceId = ra.race_id WHERE ra.round IS NOT NULL GROUP BY ALL)
SELECT *, sum(round_points) OVER (PARTITION BY race_year, driver_id ORDER BY round
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_points
FROM pr
