-- The deduplicated results with each id's latest upsert from the change feed merged in.
WITH target AS (
    SELECT DISTINCT result_id, race_id, driver_id, constructor_id, position, position_text, points
    FROM {{processed_results}} AS r
), batch AS (
    SELECT result_id, race_id, driver_id, constructor_id, position, position_text, points
    FROM (
        SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY version DESC) AS rn
        FROM {{change_feed}} AS c
        WHERE op = 'upsert'
    ) AS s
    WHERE rn = 1
)
SELECT * FROM batch
UNION ALL
SELECT * FROM target WHERE result_id NOT IN (SELECT result_id FROM batch)
