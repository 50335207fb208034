-- The processed drivers, less the load time.
-- uses: latest_drivers
SELECT driverId AS driver_id, driverRef AS driver_ref, number, code, full_name AS name, dob,
       nationality, 'timing_api' AS data_source, file_date::VARCHAR AS file_date
FROM latest_drivers
