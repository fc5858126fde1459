-- Every state of the results report, one per drop, compared with the state before.
WITH days AS (
  SELECT file_date AS day, lead(file_date) OVER (ORDER BY file_date) AS next_day FROM (
    SELECT file_date FROM results UNION SELECT file_date FROM races UNION SELECT file_date FROM circuits
    UNION SELECT file_date FROM drivers UNION SELECT file_date FROM constructors)),
res AS (
  SELECT l.day, r.* FROM (SELECT DISTINCT * FROM results) r
  JOIN (SELECT day, raceId, max(file_date) AS sent FROM days JOIN results ON file_date <= day GROUP BY ALL) l
    ON r.raceId = l.raceId AND r.file_date = l.sent),
ra AS (
  SELECT l.day, x.* FROM (SELECT DISTINCT * FROM races) x
  JOIN (SELECT day, max(file_date) AS sent FROM days JOIN races ON file_date <= day GROUP BY ALL) l ON x.file_date = l.sent),
ci AS (
  SELECT l.day, x.* FROM (SELECT DISTINCT * FROM circuits) x
  JOIN (SELECT day, max(file_date) AS sent FROM days JOIN circuits ON file_date <= day GROUP BY ALL) l ON x.file_date = l.sent),
dr AS (
  SELECT l.day, x.* FROM (SELECT DISTINCT * FROM drivers) x
  JOIN (SELECT day, max(file_date) AS sent FROM days JOIN drivers ON file_date <= day GROUP BY ALL) l ON x.file_date = l.sent),
co AS (
  SELECT l.day, x.* FROM (SELECT DISTINCT * FROM constructors) x
  JOIN (SELECT day, max(file_date) AS sent FROM days JOIN constructors ON file_date <= day GROUP BY ALL) l ON x.file_date = l.sent),
report AS (
  SELECT res.day, res.raceId AS race_id, count(*) AS n,
         row(ra.year, ra.name, ra.date, ci.location, dr.name.forename || ' ' || dr.name.surname, dr.number, dr.nationality,
             co.name, res.grid, res.fastestLap, res.time, res.points, res.position) AS line
  FROM res
  JOIN ra ON res.raceId = ra.race_id AND res.day = ra.day
  JOIN ci ON ra.circuitid = ci.circuitId AND res.day = ci.day
  JOIN dr ON res.driverId = dr.driverId AND res.day = dr.day
  JOIN co ON res.constructorId = co.constructorId AND res.day = co.day
  GROUP BY ALL),
net AS (
  SELECT day, race_id, line, sum(n) AS net FROM (
    SELECT day, race_id, line, n FROM report
    UNION ALL SELECT next_day, race_id, line, -n FROM report JOIN days USING (day) WHERE next_day IS NOT NULL)
  GROUP BY ALL HAVING sum(n) <> 0)
SELECT net.day AS file_date, net.race_id, CAST(sum(greatest(net, 0)) AS BIGINT) AS rows_added,
       CAST(sum(greatest(-net, 0)) AS BIGINT) AS rows_removed,
       coalesce((SELECT CAST(sum(n) AS BIGINT) FROM report r WHERE r.day = net.day AND r.race_id = net.race_id), 0) AS total_rows
FROM net GROUP BY net.day, net.race_id
