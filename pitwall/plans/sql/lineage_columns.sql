-- Processed results with the run's source label and file date.
SELECT *, 'weekly_feed' AS file_source, DATE '2021-03-28' AS file_date
FROM {{processed_results}} AS r
