-- The processed qualifying rows, less the load time.
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, position, q1, q2, q3,
       'timing_api' AS data_source, q.file_date::VARCHAR AS file_date
FROM qualifying q
QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY q.file_date DESC) = 1
