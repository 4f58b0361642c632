-- Driver standings over the latest snapshot of the change feed.
SELECT race_year, driver_name, driver_nationality, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM (
    SELECT race_year, driver_name, driver_nationality, team,
           sum(CAST(points AS DOUBLE)) AS total_points,
           CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
    FROM {{snapshot_standings_rows}} AS rr
    GROUP BY race_year, driver_name, driver_nationality, team
) AS g
