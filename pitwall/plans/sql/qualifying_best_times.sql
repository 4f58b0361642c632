-- Each qualifying entry's best m:ss.mmm time in milliseconds and how many sessions set one.
WITH q AS (
    SELECT DISTINCT qualifyId, raceId, driverId, position, q1, q2, q3 FROM qualifying
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(q1, '[0-9]+:[0-9]{2}\.[0-9]{3}')
             THEN CAST(split_part(q1, ':', 1) AS BIGINT) * 60000
                + CAST(substr(split_part(q1, ':', 2), 1, 2) AS BIGINT) * 1000
                + CAST(split_part(q1, '.', 2) AS BIGINT) END AS t1,
        CASE WHEN regexp_full_match(q2, '[0-9]+:[0-9]{2}\.[0-9]{3}')
             THEN CAST(split_part(q2, ':', 1) AS BIGINT) * 60000
                + CAST(substr(split_part(q2, ':', 2), 1, 2) AS BIGINT) * 1000
                + CAST(split_part(q2, '.', 2) AS BIGINT) END AS t2,
        CASE WHEN regexp_full_match(q3, '[0-9]+:[0-9]{2}\.[0-9]{3}')
             THEN CAST(split_part(q3, ':', 1) AS BIGINT) * 60000
                + CAST(substr(split_part(q3, ':', 2), 1, 2) AS BIGINT) * 1000
                + CAST(split_part(q3, '.', 2) AS BIGINT) END AS t3
    FROM q
)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, position,
       CAST(least(t1, t2, t3) AS INTEGER) AS best_ms,
       CAST((t1 IS NOT NULL)::INTEGER + (t2 IS NOT NULL)::INTEGER + (t3 IS NOT NULL)::INTEGER AS INTEGER) AS sessions
FROM parsed
