-- One result per race and driver over every drop: the lowest result id, then the latest drop.
SELECT raceId AS race_id, driverId AS driver_id, resultId AS result_id, constructorId AS constructor_id,
       position, points, file_date
FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST, file_date DESC) AS k
      FROM results) WHERE k = 1
