-- The processed circuits, less the load time.
-- uses: latest_circuits
SELECT circuitId AS circuit_id, nullif(circuitRef, '') AS circuit_ref, nullif(name, '') AS name,
       nullif(location, '') AS location, nullif(country, '') AS country,
       lat AS latitude, lng AS longitude, alt AS altitude,
       'timing_api' AS data_source, file_date::VARCHAR AS file_date
FROM latest_circuits
