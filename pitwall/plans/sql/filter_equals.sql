-- The 2020 season of the team standings.
SELECT * FROM {{constructor_standings}} AS s WHERE race_year = 2020
