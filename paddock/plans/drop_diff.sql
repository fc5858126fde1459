-- Lap keys added, removed, changed and unchanged by each re-sent race.
WITH d AS (SELECT DISTINCT raceId, driverId, lap, position, time, milliseconds, file_date FROM lap_times),
k AS (SELECT raceId, file_date, driverId, lap, list_sort(list(DISTINCT struct_pack(p := position, t := time, m := milliseconds))) AS s
      FROM d GROUP BY ALL),
sends AS (SELECT DISTINCT raceId, file_date FROM d),
pairs AS (SELECT raceId, file_date, lag(file_date) OVER (PARTITION BY raceId ORDER BY file_date) AS prev FROM sends),
p AS (SELECT * FROM pairs WHERE prev IS NOT NULL),
n AS (SELECT p.raceId, p.file_date, p.prev, k.driverId, k.lap, k.s FROM p JOIN k ON k.raceId = p.raceId AND k.file_date = p.file_date),
o AS (SELECT p.raceId, p.file_date, p.prev, k.driverId, k.lap, k.s FROM p JOIN k ON k.raceId = p.raceId AND k.file_date = p.prev),
b AS (SELECT coalesce(n.raceId, o.raceId) AS race_id, coalesce(n.file_date, o.file_date) AS file_date,
             coalesce(n.prev, o.prev) AS previous_file_date, n.s AS ns, o.s AS os
      FROM n FULL JOIN o ON n.raceId = o.raceId AND n.file_date = o.file_date
        AND n.driverId IS NOT DISTINCT FROM o.driverId AND n.lap IS NOT DISTINCT FROM o.lap)
SELECT race_id, file_date, previous_file_date, count(*) FILTER (WHERE os IS NULL) AS added,
       count(*) FILTER (WHERE ns IS NULL) AS removed,
       count(*) FILTER (WHERE ns IS NOT NULL AND os IS NOT NULL AND ns <> os) AS changed,
       count(*) FILTER (WHERE ns IS NOT NULL AND os IS NOT NULL AND ns = os) AS unchanged
FROM b GROUP BY ALL
