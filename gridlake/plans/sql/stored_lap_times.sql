-- The processed laps, less the load time.
-- uses: current_laps
SELECT race_id, driver_id, lap, position, nullif("time", '') AS "time", milliseconds,
       'timing_api' AS data_source, file_date::VARCHAR AS file_date
FROM current_laps
