-- Each result's row at the greatest version up to 3131, when that row is an upsert.
SELECT result_id, race_id, driver_id, constructor_id, position, position_text, points, status_id,
       version
FROM (
    SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY version DESC) AS rn
    FROM {{change_feed}} AS c
    WHERE version <= 3131
) AS s
WHERE rn = 1 AND op = 'upsert'
