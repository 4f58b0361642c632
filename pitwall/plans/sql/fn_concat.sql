-- Drivers' forename and surname joined by one space.
SELECT driverId AS driver_id, nullif(forename, '\N') AS forename, nullif(surname, '\N') AS surname,
       nullif(forename, '\N') || ' ' || nullif(surname, '\N') AS name
FROM drivers
