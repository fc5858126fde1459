-- Drivers and teams ranked first in every season.
WITH results_c AS (
  SELECT DISTINCT x.* FROM results x
  JOIN (SELECT raceId, max(file_date) AS d FROM results GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d),
races_c AS (SELECT DISTINCT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
circuits_c AS (SELECT DISTINCT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
drivers_c AS (SELECT DISTINCT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
constructors_c AS (SELECT DISTINCT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)),
rr AS (
  SELECT ra.year AS race_year, ra.name AS race_name, ra.date, ci.location AS circuit_location,
         dr.name.forename || ' ' || dr.name.surname AS driver_name, dr.number AS driver_number,
         dr.nationality AS driver_nationality, co.name AS team, res.grid, res.fastestLap AS fastest_lap,
         res.time AS race_time, res.points, res.position
  FROM results_c res
  JOIN races_c ra ON res.raceId = ra.race_id
  JOIN circuits_c ci ON ra.circuitid = ci.circuitId
  JOIN drivers_c dr ON res.driverId = dr.driverId
  JOIN constructors_c co ON res.constructorId = co.constructorId),
d AS (SELECT race_year, driver_name, driver_nationality, team, CAST(sum(points) AS DOUBLE) AS sum_points,
             count(*) FILTER (WHERE position = 1) AS wins FROM rr GROUP BY ALL),
t AS (SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS sum_points,
             count(*) FILTER (WHERE position = 1) AS wins FROM rr GROUP BY ALL),
dr AS (SELECT *, rank() OVER (PARTITION BY race_year ORDER BY sum_points DESC, wins DESC) AS rk FROM d),
tr AS (SELECT *, rank() OVER (PARTITION BY race_year ORDER BY sum_points DESC, wins DESC) AS rk FROM t)
SELECT race_year, 'driver' AS kind, driver_name AS name, team, sum_points, wins FROM dr WHERE rk = 1
UNION ALL
SELECT race_year, 'team' AS kind, team AS name, team, sum_points, wins FROM tr WHERE rk = 1
