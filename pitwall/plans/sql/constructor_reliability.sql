-- Per season and team id: starts, retirements and the retired share.
SELECT ra.year AS race_year, r.constructorId AS constructor_id, count(*) AS starts,
       count(*) FILTER (WHERE r.positionText = 'R') AS retired,
       CAST(count(*) FILTER (WHERE r.positionText = 'R') AS DOUBLE) / count(*) AS retired_share
FROM (SELECT DISTINCT * FROM results) AS r
JOIN races AS ra ON r.raceId = ra.raceId
WHERE r.constructorId IS NOT NULL
GROUP BY ra.year, r.constructorId
