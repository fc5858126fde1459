-- Races with their date and start time as one UTC timestamp.
WITH races_c AS (SELECT DISTINCT * FROM races WHERE file_date = (SELECT max(file_date) FROM races))
SELECT race_id, year AS race_year, round, circuitid AS circuit_id, name,
       CASE WHEN regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN
         try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp
FROM races_c
