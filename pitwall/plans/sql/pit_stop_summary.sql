-- Per race and driver: stops made and total, shortest and longest stop time.
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT stop) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, min(milliseconds) AS shortest_ms,
       max(milliseconds) AS longest_ms
FROM (SELECT DISTINCT * FROM pit_stops) AS p
GROUP BY raceId, driverId
