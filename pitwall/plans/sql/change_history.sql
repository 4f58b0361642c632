-- Each version with its first and last change time and its upsert and delete counts.
SELECT version, min(changed_at) AS first_change, max(changed_at) AS last_change,
       count(*) FILTER (WHERE op = 'upsert') AS upserts,
       count(*) FILTER (WHERE op = 'delete') AS deletes
FROM (SELECT DISTINCT * FROM result_changes) AS d
GROUP BY version
