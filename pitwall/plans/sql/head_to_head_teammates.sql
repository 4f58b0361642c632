-- Per season, team and ordered pair of teammates: shared races, finishes ahead and behind.
WITH finishes AS (
    SELECT ra.year, r.raceId, r.constructorId, r.driverId, min(r.position) AS finish
    FROM results AS r
    JOIN races AS ra ON r.raceId = ra.raceId
    WHERE r.constructorId IS NOT NULL AND r.position IS NOT NULL
    GROUP BY ALL
)
SELECT a.year AS race_year, a.constructorId AS constructor_id, a.driverId AS driver_id,
       b.driverId AS teammate_id, count(*) AS races,
       count(*) FILTER (WHERE a.finish < b.finish) AS ahead,
       count(*) FILTER (WHERE a.finish > b.finish) AS behind
FROM finishes AS a
JOIN finishes AS b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId <> b.driverId
GROUP BY ALL
