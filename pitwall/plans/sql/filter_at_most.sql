-- Processed results placed tenth or better.
SELECT * FROM {{processed_results}} AS r WHERE position <= 10
