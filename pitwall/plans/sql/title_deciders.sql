-- The first race after which the champion's lead over everyone exceeds what is still to win, else the last race.
WITH entries AS (
    SELECT ra.year AS race_year, ra.raceId AS race_id, ra.date AS race_date, coalesce(r.points, 0) AS points, coalesce(r.position = 1, false) AS won,
           d.name AS driver_name, d.nationality AS driver_nationality,
           nullif(t.name, '\N') AS team
    FROM results AS r JOIN races AS ra USING (raceId) JOIN circuits AS c ON c.circuitId = ra.circuitId
    JOIN {{processed_drivers}} AS d ON d.driver_id = r.driverId JOIN constructors AS t ON t.constructorId = r.constructorId
), both_kinds AS (
    SELECT 'drivers' AS championship, * FROM entries
    UNION ALL
    SELECT 'constructors', race_year, race_id, race_date, points, won, NULL, NULL, team FROM entries
), named AS (
    SELECT *, {'a': driver_name, 'b': driver_nationality, 'c': team}::VARCHAR AS who FROM both_kinds
), gains AS (
    SELECT championship, race_year, race_id, race_date, who, sum(CAST(points AS DOUBLE)) AS points FROM named GROUP BY ALL
), race_list AS (
    SELECT championship, race_year, race_id, race_date, max(points) AS most,
           row_number() OVER (PARTITION BY championship, race_year ORDER BY race_date, race_id) AS n,
           count(*) OVER (PARTITION BY championship, race_year) AS races
    FROM gains GROUP BY championship, race_year, race_id, race_date
), to_win AS (
    SELECT *, sum(most) OVER (PARTITION BY championship, race_year) - sum(most) OVER (PARTITION BY championship, race_year ORDER BY n) AS remaining
    FROM race_list
), people AS (
    SELECT championship, race_year, driver_name, driver_nationality, team, who,
           rank() OVER (PARTITION BY championship, race_year ORDER BY sum(CAST(points AS DOUBLE)) DESC, count(*) FILTER (WHERE won) DESC) AS place
    FROM named GROUP BY championship, race_year, driver_name, driver_nationality, team, who
), totals AS (
    SELECT l.championship, l.race_year, l.n, p.who, coalesce(sum(g.points), 0) AS total
    FROM race_list AS l JOIN people AS p USING (championship, race_year)
    LEFT JOIN (SELECT g.*, l.n FROM gains AS g JOIN race_list AS l USING (championship, race_year, race_id)) AS g
      ON g.championship = l.championship AND g.race_year = l.race_year AND g.who = p.who AND g.n <= l.n
    GROUP BY ALL
), decided AS (
    SELECT p.championship, p.race_year, p.who, min(l.n) AS n
    FROM people AS p JOIN to_win AS l USING (championship, race_year)
    JOIN totals AS own ON own.championship = p.championship AND own.race_year = p.race_year AND own.who = p.who AND own.n = l.n
    WHERE p.place = 1 AND NOT EXISTS (
        SELECT 1 FROM totals AS o WHERE o.championship = p.championship AND o.race_year = p.race_year AND o.n = l.n AND o.who <> p.who
          AND own.total - o.total <= l.remaining)
    GROUP BY ALL
)
SELECT p.championship, p.race_year, p.driver_name, p.driver_nationality, p.team, l.race_id, l.race_date, CAST(l.races - l.n AS INTEGER) AS races_left
FROM people AS p LEFT JOIN decided AS d USING (championship, race_year, who)
JOIN race_list AS l ON l.championship = p.championship AND l.race_year = p.race_year AND l.n = coalesce(d.n, l.races)
WHERE p.place = 1
