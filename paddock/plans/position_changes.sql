-- Places gained from the grid to the finishing order.
WITH results_c AS (
  SELECT DISTINCT x.* FROM results x
  JOIN (SELECT raceId, max(file_date) AS d FROM results GROUP BY raceId) m
    ON x.raceId IS NOT DISTINCT FROM m.raceId AND x.file_date = m.d)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, grid, positionOrder AS position_order,
       CASE WHEN grid IS NOT NULL AND grid <> 0 AND positionOrder IS NOT NULL THEN grid - positionOrder END AS gained
FROM results_c
