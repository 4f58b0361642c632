-- Teams ranked per season by mean pit-stop time.
WITH stops AS (
    SELECT DISTINCT raceId, driverId, stop, milliseconds FROM pit_stops WHERE milliseconds IS NOT NULL
), teams AS (
    SELECT DISTINCT resultId, raceId, driverId, constructorId FROM results
    WHERE constructorId IS NOT NULL
), per_team AS (
    SELECT ra.year AS race_year, t.constructorId AS constructor_id, count(*) AS stops,
           avg(s.milliseconds) AS avg_ms, min(s.milliseconds) AS best_ms
    FROM stops AS s
    JOIN teams AS t ON s.raceId = t.raceId AND s.driverId = t.driverId
    JOIN races AS ra ON s.raceId = ra.raceId
    GROUP BY ra.year, t.constructorId
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY avg_ms) AS INTEGER) AS rank
FROM per_team
