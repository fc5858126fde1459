-- Stops over three times their race's lower-median stop time.
WITH pit_stops_c AS (
  SELECT DISTINCT x.* FROM pit_stops x
  JOIN (SELECT raceId, max(file_date) AS d FROM pit_stops GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d),
timed AS (SELECT * FROM pit_stops_c WHERE milliseconds IS NOT NULL),
ranked AS (SELECT raceId, milliseconds, row_number() OVER (PARTITION BY raceId ORDER BY milliseconds) AS k,
                  count(*) OVER (PARTITION BY raceId) AS n FROM timed),
med AS (SELECT raceId, milliseconds AS race_median_ms FROM ranked WHERE k = ceil(n / 2))
SELECT t.raceId AS race_id, t.driverId AS driver_id, t.stop, t.lap, t.duration, t.milliseconds, m.race_median_ms,
       t.milliseconds / m.race_median_ms AS ratio
FROM timed t JOIN med m ON t.raceId IS NOT DISTINCT FROM m.raceId
WHERE t.milliseconds > 3.0 * m.race_median_ms
