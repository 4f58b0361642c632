-- Season standings at the season's end against the latest, where points or rank differ.
WITH moments AS (
    SELECT DISTINCT year AS season, make_timestamp(year + 1, 1, 1, 0, 0, 0) AS at FROM races
    UNION ALL
    SELECT NULL, max(changed_at) FROM result_changes
), states AS (
    SELECT m.season, c.*
    FROM moments AS m
    JOIN result_changes AS c ON c.changed_at <= m.at
    QUALIFY row_number() OVER (PARTITION BY m.season, c.resultId ORDER BY c.changed_at DESC, c.version DESC) = 1
), totals AS (
    SELECT s.season IS NULL AS is_current, ra.year AS race_year, d.name AS driver_name,
           d.nationality AS driver_nationality, nullif(t.name, '\N') AS team,
           sum(CAST(s.points AS DOUBLE)) AS points, count(*) FILTER (WHERE s.position = 1) AS wins
    FROM states AS s
    JOIN races AS ra ON s.raceId = ra.raceId AND (s.season IS NULL OR s.season = ra.year)
    JOIN circuits AS c ON ra.circuitId = c.circuitId
    JOIN {{processed_drivers}} AS d ON s.driverId = d.driver_id
    JOIN constructors AS t ON s.constructorId = t.constructorId
    WHERE s.op = 'upsert'
    GROUP BY ALL
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY is_current, race_year ORDER BY points DESC, wins DESC) AS INTEGER) AS place
    FROM totals
), sides AS (
    SELECT race_year, driver_name, driver_nationality, team,
           max(points) FILTER (WHERE NOT is_current) AS season_end_points,
           max(points) FILTER (WHERE is_current) AS current_points,
           max(place) FILTER (WHERE NOT is_current) AS season_end_rank,
           max(place) FILTER (WHERE is_current) AS current_rank
    FROM ranked
    GROUP BY race_year, driver_name, driver_nationality, team
)
SELECT * FROM sides
WHERE season_end_rank IS DISTINCT FROM current_rank
   OR coalesce(abs(season_end_points - current_points) > 1e-6,
               (season_end_points IS NULL) <> (current_points IS NULL))
