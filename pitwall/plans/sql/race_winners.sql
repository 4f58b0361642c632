-- The winner of every race with season, race name, driver and team names and points.
SELECT r.raceId AS race_id, r.driverId AS driver_id, ra.year AS race_year,
       nullif(ra.name, '\N') AS race_name, d.name AS driver_name, nullif(c.name, '\N') AS team,
       r.points
FROM (SELECT DISTINCT * FROM results) AS r
JOIN races AS ra ON r.raceId = ra.raceId
JOIN {{processed_drivers}} AS d ON r.driverId = d.driver_id
JOIN constructors AS c ON r.constructorId = c.constructorId
WHERE r.position = 1
