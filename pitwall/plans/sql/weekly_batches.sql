-- Arrivals per week running Sunday 22:00 to Sunday 22:00, with the closing date.
SELECT week_start, week_start + INTERVAL '7 days' AS week_end,
       CAST(week_start + INTERVAL '7 days' AS DATE) AS file_date, arrivals, results
FROM (
    SELECT time_bucket(INTERVAL '7 days', changed_at, TIMESTAMP '1950-01-01 22:00:00') AS week_start,
           count(*) AS arrivals, count(DISTINCT resultId) AS results
    FROM result_changes
    GROUP BY 1
) AS w
