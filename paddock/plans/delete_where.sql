-- Current results without team 1; rows with no team stay.
WITH results_c AS (
  SELECT DISTINCT x.* FROM results x
  JOIN (SELECT raceId, max(file_date) AS d FROM results GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, points, position, file_date
FROM results_c WHERE constructorId IS DISTINCT FROM 1
