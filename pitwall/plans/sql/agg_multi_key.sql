-- Points and wins per season, driver name, nationality and team.
SELECT race_year, driver_name, driver_nationality, team,
       sum(CAST(points AS DOUBLE)) AS total_points, count(*) FILTER (WHERE position = 1) AS wins
FROM {{race_results_rows}} AS rr
GROUP BY race_year, driver_name, driver_nationality, team
