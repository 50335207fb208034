-- The reporting mart after all deliveries, less the write time.
-- uses: accepted_race_results
SELECT * REPLACE (a.file_date::VARCHAR AS file_date)
FROM accepted_race_results a
QUALIFY driver_name IS NULL
     OR a.file_date = max(a.file_date) OVER (PARTITION BY race_id, driver_name)
