-- Places gained from grid to finish for classified results that did not start from the pit lane.
SELECT DISTINCT resultId AS result_id, raceId AS race_id, driverId AS driver_id, grid, position,
       grid - position AS places_gained
FROM results
WHERE grid > 0 AND position IS NOT NULL
