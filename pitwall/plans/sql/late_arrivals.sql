-- Results whose first delivery came more than seven whole days after race day 00:00.
SELECT * FROM (
    SELECT f.resultId AS result_id, f.raceId AS race_id, r.date AS race_date,
           f.changed_at AS first_changed_at,
           CAST(floor(epoch(f.changed_at - CAST(r.date AS TIMESTAMP)) / 86400) AS INTEGER) AS days_late
    FROM (
        SELECT *, row_number() OVER (PARTITION BY resultId ORDER BY version) AS rn
        FROM result_changes
    ) AS f
    JOIN races AS r ON f.raceId = r.raceId
    WHERE f.rn = 1
) AS l
WHERE days_late > 7
