-- Change rows after version 3131, plus each result's last upsert at or before it.
SELECT DISTINCT * FROM {{change_feed}} AS c WHERE version > 3131
UNION ALL
SELECT result_id, race_id, driver_id, constructor_id, position, position_text, points, status_id,
       version, changed_at, op
FROM (
    SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY version DESC) AS rn
    FROM {{change_feed}} AS c
    WHERE version <= 3131
) AS s
WHERE rn = 1 AND op = 'upsert'
