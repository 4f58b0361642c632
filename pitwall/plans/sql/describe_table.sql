-- Columns and simple type names of the processed results table, in table order.
SELECT * FROM (VALUES
    (1, 'result_id', 'bigint'), (2, 'race_id', 'bigint'), (3, 'driver_id', 'bigint'),
    (4, 'constructor_id', 'bigint'), (5, 'number', 'int'), (6, 'grid', 'int'),
    (7, 'position', 'int'), (8, 'position_text', 'string'), (9, 'position_order', 'int'),
    (10, 'points', 'float'), (11, 'laps', 'int'), (12, 'time', 'string'),
    (13, 'milliseconds', 'int'), (14, 'fastest_lap', 'int'), (15, 'rank', 'int'),
    (16, 'fastest_lap_time', 'string'), (17, 'fastest_lap_speed', 'float'),
    (18, 'ingestion_date', 'timestamp')
) AS t(ordinal, col_name, data_type)
