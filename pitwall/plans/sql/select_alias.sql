-- Raw races projected and renamed.
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name FROM races
