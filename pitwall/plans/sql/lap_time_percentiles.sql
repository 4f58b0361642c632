-- Per race: distinct timed laps n, and the lap times at ranks ceil(0.5 n) and ceil(0.9 n).
SELECT race_id, laps,
       sorted[CAST(ceil(0.5 * laps) AS BIGINT)] AS p50_ms,
       sorted[CAST(ceil(0.9 * laps) AS BIGINT)] AS p90_ms
FROM (
    SELECT race_id, count(*) AS laps, list_sort(list(milliseconds)) AS sorted
    FROM (
        SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, milliseconds
        FROM lap_times
        WHERE milliseconds IS NOT NULL
    ) AS l
    GROUP BY race_id
) AS g
