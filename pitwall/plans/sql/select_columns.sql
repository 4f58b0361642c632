-- Raw circuits with the columns ingestion keeps, in order.
SELECT circuitId, circuitRef, name, location, country, lat, lng, alt FROM circuits
