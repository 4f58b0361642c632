-- Each distinct top-ten result's uniform score.
SELECT result_id, position, CAST(11 - position AS INTEGER) AS calculated_points
FROM (SELECT DISTINCT * FROM {{processed_results}} AS r) AS d
WHERE position <= 10
