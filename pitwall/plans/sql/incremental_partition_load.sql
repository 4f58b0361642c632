-- Reporting rows with points zeroed, except seasons 2015 to 2024, which hold the real rows.
SELECT race_year, race_name, race_date, circuit_location, driver_name, driver_number,
       driver_nationality, team, grid, fastest_lap, race_time,
       CASE WHEN race_year BETWEEN 2015 AND 2024 THEN points ELSE CAST(0 AS FLOAT) END AS points,
       position
FROM {{race_results_rows}} AS rr
