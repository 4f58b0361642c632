-- Processed circuits without the audit column.
SELECT circuitId AS circuit_id, nullif(circuitRef, '\N') AS circuit_ref, nullif(name, '\N') AS name,
       nullif(location, '\N') AS location, nullif(country, '\N') AS country, lat AS latitude,
       lng AS longitude, alt AS altitude
FROM circuits
