-- Each circuit's fastest timed lap or laps over all seasons.
WITH laps AS (
    SELECT l.race_id, l.driver_id, l.lap, l.milliseconds, l.time, ra.year AS race_year,
           ra.circuitId AS circuit_id
    FROM (
        SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, milliseconds,
               nullif(time, '\N') AS time
        FROM lap_times WHERE milliseconds IS NOT NULL
    ) AS l
    JOIN races AS ra ON l.race_id = ra.raceId
)
SELECT l.circuit_id, nullif(c.name, '\N') AS circuit_name, l.race_id, l.race_year, l.driver_id,
       l.lap, l.milliseconds, l.time
FROM laps AS l
JOIN (SELECT circuit_id, min(milliseconds) AS best FROM laps GROUP BY circuit_id) AS b
  ON l.circuit_id = b.circuit_id AND l.milliseconds = b.best
LEFT JOIN circuits AS c ON l.circuit_id = c.circuitId
