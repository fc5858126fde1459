-- Winner, pole, fastest lap, laps run and pit stops per race.
WITH races_c AS (SELECT DISTINCT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)), results_c AS (
  SELECT DISTINCT x.* FROM results x
  JOIN (SELECT raceId, max(file_date) AS d FROM results GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d), qualifying_c AS (
  SELECT DISTINCT x.* FROM qualifying x
  JOIN (SELECT raceId, max(file_date) AS d FROM qualifying GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d), lap_times_c AS (
  SELECT DISTINCT x.* FROM lap_times x
  JOIN (SELECT raceId, max(file_date) AS d FROM lap_times GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d), pit_stops_c AS (
  SELECT DISTINCT x.* FROM pit_stops x
  JOIN (SELECT raceId, max(file_date) AS d FROM pit_stops GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d),
base AS (SELECT race_id, min(year) AS race_year, min(round) AS round FROM races_c GROUP BY race_id),
w AS (SELECT raceId, min(driverId) AS winner FROM results_c WHERE position = 1 GROUP BY raceId),
p AS (SELECT raceId, min(driverId) AS pole FROM qualifying_c WHERE position = 1 GROUP BY raceId),
b AS (SELECT raceId, min(milliseconds) AS ms FROM lap_times_c GROUP BY raceId),
f AS (SELECT l.raceId, min(l.driverId) AS fastest FROM lap_times_c l JOIN b ON l.raceId = b.raceId AND l.milliseconds = b.ms GROUP BY l.raceId),
lp AS (SELECT raceId, max(lap) AS laps FROM lap_times_c GROUP BY raceId),
ps AS (SELECT raceId, count(*) AS pit_stops FROM pit_stops_c GROUP BY raceId)
SELECT base.race_id, base.race_year, base.round, w.winner, p.pole, f.fastest, lp.laps, coalesce(ps.pit_stops, 0) AS pit_stops
FROM base LEFT JOIN w ON base.race_id = w.raceId LEFT JOIN p ON base.race_id = p.raceId
LEFT JOIN f ON base.race_id = f.raceId LEFT JOIN lp ON base.race_id = lp.raceId LEFT JOIN ps ON base.race_id = ps.raceId
