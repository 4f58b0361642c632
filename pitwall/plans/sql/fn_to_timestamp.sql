-- Races' date and start time read together; NULL unless the time is a valid HH:MM:SS.
SELECT raceId AS race_id, date, nullif(time, '\N') AS time,
       CASE WHEN regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S')
       END AS race_timestamp
FROM races
