-- Each result's latest change at or before 2010-01-01 00:00 (ties to the greater version), if an upsert.
SELECT result_id, race_id, driver_id, constructor_id, position, position_text, points, status_id,
       version
FROM (
    SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY changed_at DESC, version DESC) AS rn
    FROM {{change_feed}} AS c
    WHERE changed_at <= TIMESTAMP '2010-01-01 00:00:00'
) AS s
WHERE rn = 1 AND op = 'upsert'
