-- The newest version of each lap.
SELECT raceId AS race_id, driverId AS driver_id, lap, position, "time", milliseconds, file_date
FROM lap_times
QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
