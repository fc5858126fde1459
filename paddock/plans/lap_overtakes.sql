-- Laps moved up and places gained and lost per race and driver.
WITH lap_times_c AS (
  SELECT DISTINCT x.* FROM lap_times x
  JOIN (SELECT raceId, max(file_date) AS d FROM lap_times GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d),
per_lap AS (SELECT raceId, driverId, lap, min(position) AS pos FROM lap_times_c GROUP BY ALL),
d AS (
  SELECT c.raceId, c.driverId, p.pos - c.pos AS delta
  FROM per_lap c LEFT JOIN per_lap p
    ON c.raceId IS NOT DISTINCT FROM p.raceId AND c.driverId IS NOT DISTINCT FROM p.driverId AND c.lap = p.lap + 1)
SELECT raceId AS race_id, driverId AS driver_id, count(*) FILTER (WHERE delta > 0) AS laps_up,
       CAST(coalesce(sum(delta) FILTER (WHERE delta > 0), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(-delta) FILTER (WHERE delta < 0), 0) AS BIGINT) AS places_lost
FROM d GROUP BY ALL
