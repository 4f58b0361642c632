-- Processed constructors without the audit column.
SELECT constructorId AS constructor_id, nullif(constructorRef, '\N') AS constructor_ref,
       nullif(name, '\N') AS name, nullif(nationality, '\N') AS nationality
FROM constructors
