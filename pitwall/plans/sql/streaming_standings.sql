-- Constructor standings over all result rows.
SELECT * FROM {{constructor_standings}} AS s
