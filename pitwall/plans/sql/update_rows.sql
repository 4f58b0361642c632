-- The processed results with points doubled in races whose id is a multiple of 100.
SELECT result_id, race_id, driver_id, constructor_id, number, grid, position, position_text,
       position_order,
       CASE WHEN race_id % 100 = 0 THEN CAST(points * 2 AS FLOAT) ELSE points END AS points,
       laps, time, milliseconds, fastest_lap, rank, fastest_lap_time, fastest_lap_speed
FROM {{processed_results}} AS r
