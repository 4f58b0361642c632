-- Top-ten finishes with awarded points and the uniform 10-to-1 score; circuits take no part.
SELECT ra.year AS race_year, nullif(t.name, '\N') AS team_name, d.name AS driver_name,
       r.position, r.points, CAST(11 - r.position AS INTEGER) AS calculated_points
FROM results AS r
JOIN {{processed_drivers}} AS d ON r.driverId = d.driver_id
JOIN constructors AS t ON r.constructorId = t.constructorId
JOIN races AS ra ON r.raceId = ra.raceId
WHERE r.position <= 10
