-- The rank-one rows of the driver standings.
SELECT race_year, driver_name, driver_nationality, team, total_points, wins
FROM {{driver_standings}} AS s WHERE rank = 1
