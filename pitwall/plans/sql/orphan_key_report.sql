-- Results with a missing race, circuit, driver or team reference, listed in that order.
WITH r AS (
    SELECT DISTINCT resultId, raceId, driverId, constructorId FROM results
), flags AS (
    SELECT r.*, ra.raceId IS NULL AS race_missing,
           (ra.raceId IS NOT NULL AND c.circuitId IS NULL) AS circuit_missing,
           d.driverId IS NULL AS driver_missing, t.constructorId IS NULL AS team_missing
    FROM r
    LEFT JOIN races AS ra ON r.raceId = ra.raceId
    LEFT JOIN circuits AS c ON ra.circuitId = c.circuitId
    LEFT JOIN drivers AS d ON r.driverId = d.driverId
    LEFT JOIN constructors AS t ON r.constructorId = t.constructorId
)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id,
       concat_ws(',', CASE WHEN race_missing THEN 'race' END,
                      CASE WHEN circuit_missing THEN 'circuit' END,
                      CASE WHEN driver_missing THEN 'driver' END,
                      CASE WHEN team_missing THEN 'constructor' END) AS missing
FROM flags
WHERE race_missing OR circuit_missing OR driver_missing OR team_missing
