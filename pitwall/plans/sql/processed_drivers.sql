-- Processed drivers without the audit column: one display name, \N as NULL.
SELECT driverId AS driver_id, nullif(driverRef, '\N') AS driver_ref, number,
       nullif(code, '\N') AS code, dob, nullif(nationality, '\N') AS nationality,
       nullif(forename, '\N') || ' ' || nullif(surname, '\N') AS name
FROM drivers
