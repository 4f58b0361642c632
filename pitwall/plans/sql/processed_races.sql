-- Processed races without the audit column; the start time is NULL unless a valid HH:MM:SS.
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id,
       nullif(name, '\N') AS name,
       CASE WHEN regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S')
       END AS race_timestamp
FROM races
