-- The processed results with one row per result id.
SELECT DISTINCT * FROM {{processed_results}} AS r
