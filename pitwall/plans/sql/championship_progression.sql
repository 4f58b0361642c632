-- Each driver's points race by race through a season, with the running total.
SELECT race_year, race_id, race_date, driver_id, points,
       sum(points) OVER (PARTITION BY race_year, driver_id ORDER BY race_date, race_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM (
    SELECT r.raceId AS race_id, r.driverId AS driver_id, ra.year AS race_year, ra.date AS race_date,
           sum(CAST(r.points AS DOUBLE)) AS points
    FROM (SELECT DISTINCT * FROM results) AS r
    JOIN races AS ra ON r.raceId = ra.raceId
    GROUP BY r.raceId, r.driverId, ra.year, ra.date
) AS p
