-- The results change feed with snake-case columns.
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, position, positionText AS position_text, points,
       statusId AS status_id, version, changed_at, op
FROM result_changes
