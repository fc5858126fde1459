-- The rows holding each race's least lap time.
WITH lap_times_c AS (
  SELECT DISTINCT x.* FROM lap_times x
  JOIN (SELECT raceId, max(file_date) AS d FROM lap_times GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d),
best AS (SELECT raceId, min(milliseconds) AS ms FROM lap_times_c GROUP BY raceId)
SELECT DISTINCT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.milliseconds, l.time
FROM lap_times_c l JOIN best b ON l.raceId IS NOT DISTINCT FROM b.raceId AND l.milliseconds = b.ms
