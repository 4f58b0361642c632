-- The processed results without any result id the change feed deletes.
SELECT * FROM {{processed_results}} AS r
WHERE NOT EXISTS (
    SELECT 1 FROM result_changes AS c WHERE c.op = 'delete' AND c.resultId = r.result_id
)
