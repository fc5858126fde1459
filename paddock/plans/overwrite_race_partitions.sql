-- Pit-stop rows per race after overwriting race partitions drop by drop.
SELECT r.raceId AS race_id, count(*) AS rows, max(r.file_date) AS file_date
FROM pit_stops r JOIN (SELECT raceId, max(file_date) AS d FROM pit_stops GROUP BY raceId) m
  ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.d GROUP BY r.raceId
