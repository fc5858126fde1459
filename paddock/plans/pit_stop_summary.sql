-- Stops, total and quickest stop time and longest stop text per race and driver.
WITH pit_stops_c AS (
  SELECT DISTINCT x.* FROM pit_stops x
  JOIN (SELECT raceId, max(file_date) AS d FROM pit_stops GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_pit_ms, min(milliseconds) AS best_stop_ms,
       arg_min_null(duration, (milliseconds IS NULL, -milliseconds, stop)) AS longest_duration
FROM pit_stops_c GROUP BY ALL
