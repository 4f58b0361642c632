-- Wins per season and team.
SELECT race_year, team, count(*) FILTER (WHERE position = 1) AS wins
FROM {{race_results_rows}} AS rr GROUP BY race_year, team
