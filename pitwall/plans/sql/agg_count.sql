-- Scored finishes per driver name.
SELECT driver_name, count(*) AS total_races FROM {{calculated_race_results}} AS s GROUP BY driver_name
