-- The processed teams, less the load time.
-- uses: latest_constructors
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
       'timing_api' AS data_source, file_date::VARCHAR AS file_date
FROM latest_constructors
