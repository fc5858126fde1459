-- Race results over the current data: one wide row per result joined to its race,
-- circuit, driver and team (created_dt left out: it is the run time).
WITH res AS (
  SELECT DISTINCT r.* FROM results r
  JOIN (SELECT raceId, max(file_date) AS d FROM results GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.d),
ra AS (SELECT DISTINCT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
ci AS (SELECT DISTINCT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
dr AS (SELECT DISTINCT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
co AS (SELECT DISTINCT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors))
SELECT ra.year AS race_year, ra.name AS race_name, ra.date, ci.location AS circuit_location,
       dr.name.forename || ' ' || dr.name.surname AS driver_name, dr.number AS driver_number,
       dr.nationality AS driver_nationality, co.name AS team, res.grid, res.fastestLap AS fastest_lap,
       res.time AS race_time, res.points, res.position
FROM res
JOIN ra ON res.raceId = ra.race_id
JOIN ci ON ra.circuitid = ci.circuitId
JOIN dr ON res.driverId = dr.driverId
JOIN co ON res.constructorId = co.constructorId
