-- Career totals per driver name across all seasons.
SELECT driver_name, count(DISTINCT race_year) AS seasons, count(*) AS starts,
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       sum(CAST(points AS DOUBLE)) AS total_points, min(race_year) AS first_season,
       max(race_year) AS last_season
FROM {{race_results_rows}} AS rr
GROUP BY driver_name
