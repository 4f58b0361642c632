-- Rows per race and dataset, and the datasets absent though present elsewhere in the season.
WITH counts AS (
    SELECT ra.raceId AS race_id, ra.year AS race_year,
           (SELECT count(DISTINCT resultId) FROM results AS r WHERE r.raceId = ra.raceId) AS entries,
           (SELECT count(DISTINCT qualifyId) FROM qualifying AS q WHERE q.raceId = ra.raceId) AS qualified,
           (SELECT count(DISTINCT (driverId, stop)) FROM pit_stops AS p WHERE p.raceId = ra.raceId) AS stops,
           (SELECT CAST(coalesce(sum(laps), 0) AS BIGINT)
            FROM (SELECT DISTINCT resultId, raceId, laps FROM results) AS r
            WHERE r.raceId = ra.raceId) AS laps_driven,
           (SELECT count(DISTINCT (driverId, lap)) FROM lap_times AS l WHERE l.raceId = ra.raceId) AS laps_recorded
    FROM races AS ra
)
SELECT *, concat_ws(',',
    CASE WHEN entries = 0 AND max(entries) OVER s > 0 THEN 'results' END,
    CASE WHEN qualified = 0 AND max(qualified) OVER s > 0 THEN 'qualifying' END,
    CASE WHEN stops = 0 AND max(stops) OVER s > 0 THEN 'pit_stops' END,
    CASE WHEN laps_recorded = 0 AND max(laps_recorded) OVER s > 0 THEN 'lap_times' END) AS missing
FROM counts
WINDOW s AS (PARTITION BY race_year)
