-- Races present in the latest results drop.
SELECT DISTINCT raceId AS race_id FROM results WHERE file_date = (SELECT max(file_date) FROM results)
