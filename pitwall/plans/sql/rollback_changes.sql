-- Change rows that turn the latest snapshot back into the snapshot at version 3131.
SELECT coalesce(t.result_id, n.result_id) AS result_id,
       t.race_id, t.driver_id, t.constructor_id, t.position, t.position_text, t.points, t.status_id,
       CASE WHEN t.result_id IS NOT NULL THEN 'upsert' ELSE 'delete' END AS op
FROM {{snapshot_as_of}} AS t
FULL OUTER JOIN {{snapshot_latest}} AS n ON t.result_id = n.result_id
WHERE t.result_id IS NULL OR n.result_id IS NULL
   OR t.race_id IS DISTINCT FROM n.race_id OR t.driver_id IS DISTINCT FROM n.driver_id
   OR t.constructor_id IS DISTINCT FROM n.constructor_id OR t.position IS DISTINCT FROM n.position
   OR t.position_text IS DISTINCT FROM n.position_text OR t.points IS DISTINCT FROM n.points
   OR t.status_id IS DISTINCT FROM n.status_id
