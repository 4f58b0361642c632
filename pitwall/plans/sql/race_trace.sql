-- Elapsed time and gaps after every lap; NULL once a lap is missing or has no time.
WITH laps AS (
    SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, milliseconds FROM lap_times
), summed AS (
    SELECT a.race_id, a.driver_id, a.lap,
           CASE WHEN a.lap >= 1 AND count(b.milliseconds) = a.lap THEN CAST(sum(b.milliseconds) AS BIGINT) END AS elapsed_ms
    FROM laps AS a
    LEFT JOIN laps AS b ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND b.lap BETWEEN 1 AND a.lap
    GROUP BY a.race_id, a.driver_id, a.lap
), times AS (
    SELECT race_id, lap, elapsed_ms, min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS leader,
           lag(elapsed_ms) OVER (PARTITION BY race_id, lap ORDER BY elapsed_ms) AS ahead
    FROM (SELECT DISTINCT race_id, lap, elapsed_ms FROM summed WHERE elapsed_ms IS NOT NULL) AS d
)
SELECT s.race_id, s.driver_id, s.lap, s.elapsed_ms, s.elapsed_ms - t.leader AS gap_to_leader_ms,
       s.elapsed_ms - t.ahead AS gap_ahead_ms
FROM summed AS s
LEFT JOIN times AS t ON s.race_id = t.race_id AND s.lap = t.lap AND s.elapsed_ms = t.elapsed_ms
