-- Per race and driver: first and last lap, positions on them, and laps that gained places.
WITH laps AS (
    SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position FROM lap_times
), marked AS (
    SELECT *, lag(position) OVER (PARTITION BY race_id, driver_id ORDER BY lap) AS prev FROM laps
), agg AS (
    SELECT race_id, driver_id, min(lap) AS first_lap, max(lap) AS last_lap,
           count(*) FILTER (WHERE position < prev) AS gains
    FROM marked
    GROUP BY race_id, driver_id
)
SELECT a.race_id, a.driver_id, a.first_lap, a.last_lap, s.position AS start_position,
       e.position AS end_position, a.gains
FROM agg AS a
JOIN laps AS s ON s.race_id = a.race_id AND s.driver_id = a.driver_id AND s.lap = a.first_lap
JOIN laps AS e ON e.race_id = a.race_id AND e.driver_id = a.driver_id AND e.lap = a.last_lap
