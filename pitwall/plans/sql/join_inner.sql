-- Races with their circuit's location; races at unknown circuits drop out.
SELECT r.raceId AS race_id, r.year AS race_year, nullif(r.name, '\N') AS name,
       r.circuitId AS circuit_id, nullif(c.location, '\N') AS location
FROM races AS r JOIN circuits AS c ON r.circuitId = c.circuitId
