-- The fastest race lap at each circuit.
WITH lap_times_c AS (
  SELECT DISTINCT x.* FROM lap_times x
  JOIN (SELECT raceId, max(file_date) AS d FROM lap_times GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d), races_c AS (SELECT DISTINCT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
j AS (SELECT l.*, r.circuitid, r.year AS race_year FROM lap_times_c l JOIN races_c r ON l.raceId = r.race_id),
b AS (SELECT circuitid, min(milliseconds) AS ms FROM j GROUP BY circuitid)
SELECT DISTINCT j.circuitid AS circuit_id, j.milliseconds, j.driverId AS driver_id, j.raceId AS race_id, j.race_year, j.lap
FROM j JOIN b ON j.circuitid IS NOT DISTINCT FROM b.circuitid AND j.milliseconds = b.ms
