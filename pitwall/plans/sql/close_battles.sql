-- Longest runs of at least three laps on which two drivers of a race are within a second of each other.
WITH trace AS (
    SELECT race_id, driver_id, lap, elapsed_ms FROM {{race_trace}} AS t WHERE elapsed_ms IS NOT NULL
), close AS (
    SELECT a.race_id, a.driver_id, b.driver_id AS rival_id, a.lap, sign(b.elapsed_ms - a.elapsed_ms) AS leads
    FROM trace AS a JOIN trace AS b ON a.race_id = b.race_id AND a.lap = b.lap AND a.driver_id < b.driver_id
    WHERE abs(a.elapsed_ms - b.elapsed_ms) <= 1000
), runs AS (
    SELECT *, lap - row_number() OVER (PARTITION BY race_id, driver_id, rival_id ORDER BY lap) AS run FROM close
), led AS (
    SELECT *, lag(leads) OVER (PARTITION BY race_id, driver_id, rival_id, run ORDER BY lap) AS before FROM runs WHERE leads <> 0
), changes AS (
    SELECT race_id, driver_id, rival_id, run, count(*) FILTER (WHERE leads <> before) AS n FROM led GROUP BY ALL
)
SELECT r.race_id, r.driver_id, r.rival_id, min(lap) AS first_lap, max(lap) AS last_lap, CAST(count(*) AS INTEGER) AS laps,
       CAST(coalesce(any_value(n), 0) AS INTEGER) AS lead_changes
FROM runs AS r LEFT JOIN changes AS c USING (race_id, driver_id, rival_id, run)
GROUP BY r.race_id, r.driver_id, r.rival_id, r.run
HAVING count(*) >= 3
