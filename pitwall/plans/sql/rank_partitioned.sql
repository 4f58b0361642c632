-- Driver standings ranked within each season.
SELECT * FROM {{driver_standings}} AS s
