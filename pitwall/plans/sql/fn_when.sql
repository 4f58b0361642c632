-- Each distinct result's win flag: true for first place, NULL otherwise.
SELECT result_id, position, CASE WHEN position = 1 THEN true END AS is_win
FROM (SELECT DISTINCT * FROM {{processed_results}} AS r) AS d
