-- Mean uniform score per driver name.
SELECT driver_name, avg(calculated_points) AS avg_points
FROM {{calculated_race_results}} AS s GROUP BY driver_name
