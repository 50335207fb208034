-- The stored rows of each race in each fact table.
-- uses: stored_results, stored_pit_stops, stored_lap_times, stored_qualifying
SELECT 'results' AS table_name, race_id, count(*) AS row_count FROM stored_results GROUP BY 2
UNION ALL SELECT 'pit_stops', race_id, count(*) FROM stored_pit_stops GROUP BY 2
UNION ALL SELECT 'lap_times', race_id, count(*) FROM stored_lap_times GROUP BY 2
UNION ALL SELECT 'qualifying', race_id, count(*) FROM stored_qualifying GROUP BY 2
