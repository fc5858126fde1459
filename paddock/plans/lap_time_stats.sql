-- Laps, best, mean, total and spread of lap times per race and driver.
WITH lap_times_c AS (
  SELECT DISTINCT x.* FROM lap_times x
  JOIN (SELECT raceId, max(file_date) AS d FROM lap_times GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       stddev_samp(milliseconds) AS stddev_ms
FROM lap_times_c GROUP BY ALL
