-- Deduplicated results after every change: latest change per id wins, deletes remove.
WITH base AS (
    SELECT DISTINCT result_id, race_id, driver_id, constructor_id, position, position_text, points
    FROM {{processed_results}} AS r
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY version DESC) AS rn
        FROM {{change_feed}} AS c
    ) AS s
    WHERE rn = 1
)
SELECT result_id, race_id, driver_id, constructor_id, position, position_text, points,
       version AS last_version
FROM latest WHERE op = 'upsert'
UNION ALL
SELECT *, CAST(NULL AS BIGINT) AS last_version
FROM base WHERE result_id NOT IN (SELECT result_id FROM latest)
