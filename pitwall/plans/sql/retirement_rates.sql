-- Per season: starters, classified, retired and the classified share.
SELECT ra.year AS race_year, count(*) AS starts, count(r.position) AS classified,
       count(*) FILTER (WHERE r.positionText = 'R') AS retired,
       CAST(count(r.position) AS DOUBLE) / count(*) AS classified_share
FROM (SELECT DISTINCT * FROM results) AS r
JOIN races AS ra ON r.raceId = ra.raceId
GROUP BY ra.year
