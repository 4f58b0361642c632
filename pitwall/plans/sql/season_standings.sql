-- The 2020 season of the driver standings.
SELECT * FROM {{driver_standings}} AS s WHERE race_year = 2020
