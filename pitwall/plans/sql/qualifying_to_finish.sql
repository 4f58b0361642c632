-- Per season and driver: classified results with a qualifying entry and mean places gained.
SELECT ra.year AS race_year, r.driverId AS driver_id, count(*) AS races,
       avg(q.position - r.position) AS avg_places_gained
FROM (SELECT DISTINCT * FROM results) AS r
JOIN (SELECT DISTINCT * FROM qualifying) AS q ON r.raceId = q.raceId AND r.driverId = q.driverId
JOIN races AS ra ON r.raceId = ra.raceId
WHERE r.position IS NOT NULL
GROUP BY ra.year, r.driverId
