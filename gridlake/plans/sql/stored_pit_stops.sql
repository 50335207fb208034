-- The processed pit stops, less the load time.
-- uses: accepted_pit_stops
SELECT raceId AS race_id, driverId AS driver_id, stop, lap, "time", duration, milliseconds,
       'timing_api' AS data_source, a.file_date::VARCHAR AS file_date
FROM accepted_pit_stops a
QUALIFY keyless OR a.file_date = max(a.file_date) OVER (PARTITION BY raceId, driverId, stop)
