-- The rank-one rows of the team standings.
SELECT race_year, team, total_points, wins FROM {{constructor_standings}} AS s WHERE rank = 1
