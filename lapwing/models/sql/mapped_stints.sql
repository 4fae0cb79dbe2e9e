-- The raw stints with the compound that they are published as.
SELECT *, if(upper(compound) IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET'),
             upper(compound), 'UNKNOWN') AS mapped
FROM stints
