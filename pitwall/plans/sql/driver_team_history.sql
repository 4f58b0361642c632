-- Spells of consecutive results of a driver with one team.
WITH entries AS (
    SELECT DISTINCT r.driverId AS driver_id, r.constructorId AS constructor_id, ra.date, r.raceId, r.resultId
    FROM results AS r
    JOIN races AS ra ON r.raceId = ra.raceId
    WHERE r.constructorId IS NOT NULL
), marked AS (
    SELECT *, lag(constructor_id) OVER (PARTITION BY driver_id ORDER BY date, raceId, resultId)
              IS DISTINCT FROM constructor_id AS starts
    FROM entries
), numbered AS (
    SELECT *, CAST(count(*) FILTER (WHERE starts) OVER (
        PARTITION BY driver_id ORDER BY date, raceId, resultId) AS INTEGER) AS spell
    FROM marked
)
SELECT driver_id, spell, constructor_id, min(date) AS first_race, max(date) AS last_race,
       count(DISTINCT raceId) AS races
FROM numbered
GROUP BY driver_id, spell, constructor_id
