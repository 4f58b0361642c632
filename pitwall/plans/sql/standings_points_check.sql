-- Per season, driver and team standings' total points and whether they agree.
SELECT coalesce(d.race_year, t.race_year) AS race_year, d.driver_points, t.team_points,
       coalesce(abs(d.driver_points - t.team_points)
                <= 1e-6 * greatest(abs(d.driver_points), abs(t.team_points), 1e-300), false) AS matches
FROM (SELECT race_year, sum(total_points) AS driver_points FROM {{driver_standings}} AS s GROUP BY race_year) AS d
FULL OUTER JOIN (SELECT race_year, sum(total_points) AS team_points FROM {{constructor_standings}} AS s GROUP BY race_year) AS t
  ON d.race_year = t.race_year
