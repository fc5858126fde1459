-- Team standings of the 2020 season over the current data.
WITH results_c AS (
  SELECT DISTINCT x.* FROM results x
  JOIN (SELECT raceId, max(file_date) AS d FROM results GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d),
races_c AS (SELECT DISTINCT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
circuits_c AS (SELECT DISTINCT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
drivers_c AS (SELECT DISTINCT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
constructors_c AS (SELECT DISTINCT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)),
rr AS (
  SELECT ra.year AS race_year, ra.name AS race_name, dr.name.forename || ' ' || dr.name.surname AS driver_name,
         dr.nationality AS driver_nationality, co.name AS team, res.points, res.position
  FROM results_c res
  JOIN races_c ra ON res.raceId = ra.race_id
  JOIN circuits_c ci ON ra.circuitid = ci.circuitId
  JOIN drivers_c dr ON res.driverId = dr.driverId
  JOIN constructors_c co ON res.constructorId = co.constructorId),
totals AS (
  SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS sum_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM rr WHERE race_year = 2020 GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY sum_points DESC, wins DESC) AS INT) AS rank FROM totals
