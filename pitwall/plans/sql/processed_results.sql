-- Processed results without the audit column: snake-case names, statusId dropped, \N as NULL.
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, grid, position,
       nullif(positionText, '\N') AS position_text, positionOrder AS position_order, points, laps,
       nullif(time, '\N') AS time, milliseconds, fastestLap AS fastest_lap, rank,
       nullif(fastestLapTime, '\N') AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed
FROM results
