-- Drivers who raced for two or more teams within a season.
SELECT ra.year AS race_year, r.driverId AS driver_id, count(DISTINCT r.constructorId) AS teams,
       count(DISTINCT r.resultId) AS starts
FROM results AS r
JOIN races AS ra ON r.raceId = ra.raceId
GROUP BY ra.year, r.driverId
HAVING count(DISTINCT r.constructorId) >= 2
