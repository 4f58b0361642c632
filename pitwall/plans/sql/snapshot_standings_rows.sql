-- Reporting join of the latest snapshot's results: season, driver, team, points, position.
SELECT ra.race_year, d.name AS driver_name, d.nationality AS driver_nationality,
       nullif(t.name, '\N') AS team, s.points, s.position
FROM {{snapshot_latest}} AS s
JOIN {{processed_races}} AS ra ON s.race_id = ra.race_id
JOIN circuits AS c ON ra.circuit_id = c.circuitId
JOIN {{processed_drivers}} AS d ON s.driver_id = d.driver_id
JOIN constructors AS t ON s.constructor_id = t.constructorId
