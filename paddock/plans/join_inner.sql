-- Circuits paired with their 2019 races.
WITH circuits_c AS (SELECT DISTINCT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)), races_c AS (SELECT DISTINCT * FROM races WHERE file_date = (SELECT max(file_date) FROM races))
SELECT c.name AS circuit_name, c.location, c.country, r.name AS race_name, r.round
FROM races_c r JOIN circuits_c c ON r.circuitid = c.circuitId WHERE r.year = 2019
