-- Circuits that held no race in 2019.
WITH circuits_c AS (SELECT DISTINCT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)), races_c AS (SELECT DISTINCT * FROM races WHERE file_date = (SELECT max(file_date) FROM races))
SELECT c.name AS circuit_name, c.circuitRef AS circuit_ref, c.country, c.location FROM circuits_c c
WHERE NOT EXISTS (SELECT 1 FROM races_c r WHERE r.year = 2019 AND r.circuitid = c.circuitId)
