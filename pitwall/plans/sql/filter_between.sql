-- Scored results of the seasons 2011 to 2020.
SELECT * FROM {{calculated_race_results}} AS s WHERE race_year BETWEEN 2011 AND 2020
