-- For each race, all laps of the last delivery that mentions it.
SELECT driverId AS driver_id, lap, position, "time", milliseconds,
       l.file_date::VARCHAR AS file_date, raceId AS race_id
FROM lap_times l
QUALIFY l.file_date = max(l.file_date) OVER (PARTITION BY raceId)
