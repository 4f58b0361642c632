-- Teams with at least 100 scored finishes.
SELECT team_name, count(*) AS total_races FROM {{calculated_race_results}} AS s
GROUP BY team_name HAVING count(*) >= 100
