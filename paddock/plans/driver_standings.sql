-- Driver standings of the 2020 season over the current data.
WITH res AS (
  SELECT DISTINCT r.* FROM results r
  JOIN (SELECT raceId, max(file_date) AS d FROM results GROUP BY raceId) m
    ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.d),
ra AS (SELECT DISTINCT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
ci AS (SELECT DISTINCT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
dr AS (SELECT DISTINCT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
co AS (SELECT DISTINCT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)),
rr AS (
  SELECT ra.year AS race_year, dr.name.forename || ' ' || dr.name.surname AS driver_name,
         dr.nationality AS driver_nationality, co.name AS team, res.points, res.position
  FROM res
  JOIN ra ON res.raceId = ra.race_id
  JOIN ci ON ra.circuitid = ci.circuitId
  JOIN dr ON res.driverId = dr.driverId
  JOIN co ON res.constructorId = co.constructorId
  WHERE ra.year = 2020),
totals AS (
  SELECT race_year, driver_name, driver_nationality, team,
         CAST(sum(points) AS DOUBLE) AS sum_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM rr GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY sum_points DESC, wins DESC) AS INT) AS rank
FROM totals
