-- Season team standings: points, wins and rank per season and team name.
SELECT race_year, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM (
    SELECT race_year, team, sum(CAST(points AS DOUBLE)) AS total_points,
           CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
    FROM {{race_results_rows}} AS rr
    GROUP BY race_year, team
) AS g
