-- The reporting rows of every 2020 race named exactly 'Lumeria Grand Prix' (created_date left out).
SELECT * FROM {{race_results_rows}} AS rr
WHERE race_year = 2020 AND race_name = 'Lumeria Grand Prix'
