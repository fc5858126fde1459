-- Lap-time rows per drop and race.
SELECT file_date, raceId AS race_id, count(*) AS rows FROM lap_times GROUP BY ALL
