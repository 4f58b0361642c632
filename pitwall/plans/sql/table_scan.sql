-- All rows of the raw results table.
SELECT * FROM results
