-- The 25 longest pit stops in a stated order.
WITH pit_stops_c AS (
  SELECT DISTINCT x.* FROM pit_stops x
  JOIN (SELECT raceId, max(file_date) AS d FROM pit_stops GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d)
SELECT CAST(row_number() OVER (ORDER BY milliseconds DESC NULLS LAST, raceId NULLS FIRST, driverId NULLS FIRST,
                                    lap NULLS FIRST, stop NULLS FIRST) AS INT) AS ordinal,
       raceId AS race_id, driverId AS driver_id, stop, lap, duration, milliseconds
FROM pit_stops_c
ORDER BY milliseconds DESC NULLS LAST, raceId NULLS FIRST, driverId NULLS FIRST, lap NULLS FIRST, stop NULLS FIRST
LIMIT 25
