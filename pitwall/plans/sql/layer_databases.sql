-- The tables each layer holds after a full run.
SELECT * FROM (VALUES
    ('raw', 'circuits'), ('raw', 'races'), ('raw', 'constructors'), ('raw', 'drivers'),
    ('raw', 'results'), ('raw', 'pit_stops'), ('raw', 'lap_times'), ('raw', 'qualifying'),
    ('processed', 'circuits'), ('processed', 'races'), ('processed', 'constructors'),
    ('processed', 'drivers'), ('processed', 'results'), ('processed', 'pit_stops'),
    ('processed', 'lap_times'), ('processed', 'qualifying'),
    ('presentation', 'race_results'), ('presentation', 'driver_standings'),
    ('presentation', 'constructor_standings'), ('presentation', 'calculated_race_results')
) AS t(layer, table_name)
