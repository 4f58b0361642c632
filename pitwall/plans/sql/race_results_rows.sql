-- The wide reporting rows without created_date: results with race, circuit, driver and team.
SELECT ra.race_year, ra.name AS race_name, ra.race_timestamp AS race_date,
       nullif(c.location, '\N') AS circuit_location, d.name AS driver_name,
       d.number AS driver_number, d.nationality AS driver_nationality,
       nullif(t.name, '\N') AS team, r.grid, r.fastest_lap, r.time AS race_time, r.points,
       r.position
FROM {{processed_results}} AS r
JOIN {{processed_races}} AS ra ON r.race_id = ra.race_id
JOIN circuits AS c ON ra.circuit_id = c.circuitId
JOIN {{processed_drivers}} AS d ON r.driver_id = d.driver_id
JOIN constructors AS t ON r.constructor_id = t.constructorId
