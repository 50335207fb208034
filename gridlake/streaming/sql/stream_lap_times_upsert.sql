-- The newest version of each lap.
-- uses: current_laps
SELECT * REPLACE (file_date::VARCHAR AS file_date) FROM current_laps
