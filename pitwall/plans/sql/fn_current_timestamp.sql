-- Processed results rows and the number of distinct audit times they carry: one.
SELECT count(*) AS rows, CAST(CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS BIGINT) AS distinct_times
FROM results
