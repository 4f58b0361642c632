-- Raw drivers without the url column.
SELECT driverId, driverRef, number, code, forename, surname, dob, nationality FROM drivers
