-- Stints between pit stops: each ends on a stop's lap or on the driver's last lap.
WITH driven AS (
    SELECT raceId AS race_id, driverId AS driver_id, min(lap) AS a, max(lap) AS b
    FROM lap_times
    WHERE raceId IN (SELECT raceId FROM pit_stops)
    GROUP BY raceId, driverId
), ends AS (
    SELECT race_id, driver_id, a, b AS last_lap FROM driven
    UNION
    SELECT d.race_id, d.driver_id, d.a, p.lap
    FROM driven AS d
    JOIN pit_stops AS p ON p.raceId = d.race_id AND p.driverId = d.driver_id AND p.lap >= d.a AND p.lap < d.b
), stints AS (
    SELECT race_id, driver_id, last_lap,
           CAST(row_number() OVER w AS INTEGER) AS stint,
           coalesce(lag(last_lap) OVER w + 1, a) AS first_lap
    FROM ends
    WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY last_lap)
)
SELECT race_id, driver_id, stint, first_lap, last_lap, last_lap - first_lap + 1 AS laps FROM stints
