-- Raw drivers with the display name appended.
SELECT *, nullif(forename, '\N') || ' ' || nullif(surname, '\N') AS name FROM drivers
