-- The processed results, as the overwritten table holds them.
SELECT * FROM {{processed_results}} AS r
