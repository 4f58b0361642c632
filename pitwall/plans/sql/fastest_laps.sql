-- Each race's fastest lap or laps over distinct lap rows with a time.
SELECT race_id, driver_id, lap, milliseconds, time
FROM (
    SELECT *, min(milliseconds) OVER (PARTITION BY race_id) AS best
    FROM (
        SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, milliseconds,
               nullif(time, '\N') AS time
        FROM lap_times
        WHERE milliseconds IS NOT NULL
    ) AS l
) AS b
WHERE milliseconds = best
