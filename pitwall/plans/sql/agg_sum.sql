-- Points per season and driver name.
SELECT race_year, driver_name, sum(CAST(points AS DOUBLE)) AS total_points
FROM {{race_results_rows}} AS rr GROUP BY race_year, driver_name
