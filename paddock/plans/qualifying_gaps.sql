-- Best session time and gap to the race's fastest per qualifier.
WITH qualifying_c AS (
  SELECT DISTINCT x.* FROM qualifying x
  JOIN (SELECT raceId, max(file_date) AS d FROM qualifying GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d),
t AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, position,
         least(
           CASE WHEN regexp_full_match(q1, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN
             CAST(split_part(q1, ':', 1) AS BIGINT) * 60000 + CAST(substr(split_part(q1, ':', 2), 1, 2) AS BIGINT) * 1000
             + CAST(substr(split_part(q1, ':', 2), 4, 3) AS BIGINT) END,
           CASE WHEN regexp_full_match(q2, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN
             CAST(split_part(q2, ':', 1) AS BIGINT) * 60000 + CAST(substr(split_part(q2, ':', 2), 1, 2) AS BIGINT) * 1000
             + CAST(substr(split_part(q2, ':', 2), 4, 3) AS BIGINT) END,
           CASE WHEN regexp_full_match(q3, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN
             CAST(split_part(q3, ':', 1) AS BIGINT) * 60000 + CAST(substr(split_part(q3, ':', 2), 1, 2) AS BIGINT) * 1000
             + CAST(substr(split_part(q3, ':', 2), 4, 3) AS BIGINT) END) AS best_ms
  FROM qualifying_c)
SELECT t.*, t.best_ms - min(t.best_ms) OVER (PARTITION BY t.race_id) AS gap_ms FROM t
