-- Top-ten finishes scored 11 minus position over the current data.
WITH results_c AS (
  SELECT DISTINCT x.* FROM results x
  JOIN (SELECT raceId, max(file_date) AS d FROM results GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d),
races_c AS (SELECT DISTINCT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
circuits_c AS (SELECT DISTINCT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
drivers_c AS (SELECT DISTINCT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
constructors_c AS (SELECT DISTINCT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)),
calc AS (
  SELECT ra.year AS race_year, co.name AS team_name, dr.name.forename || ' ' || dr.name.surname AS driver_name,
         res.position, res.points, CAST(11 - res.position AS INT) AS calculated_points
  FROM results_c res
  JOIN drivers_c dr ON res.driverId = dr.driverId
  JOIN constructors_c co ON res.constructorId = co.constructorId
  JOIN races_c ra ON res.raceId = ra.race_id
  WHERE res.position BETWEEN 1 AND 10)
SELECT * FROM calc
