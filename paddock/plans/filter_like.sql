-- 2019 races whose name starts with Australian.
WITH races_c AS (SELECT DISTINCT * FROM races WHERE file_date = (SELECT max(file_date) FROM races))
SELECT race_id, year AS race_year, round, circuitid AS circuit_id, name, date FROM races_c
WHERE year = 2019 AND starts_with(name, 'Australian')
