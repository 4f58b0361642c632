-- Per season and driver: distinct laps, mean and best lap time.
SELECT r.year AS race_year, l.driver_id, count(*) AS laps, avg(l.milliseconds) AS avg_lap_ms,
       min(l.milliseconds) AS best_lap_ms
FROM (
    SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, milliseconds FROM lap_times
) AS l
JOIN races AS r ON l.race_id = r.raceId
GROUP BY r.year, l.driver_id
