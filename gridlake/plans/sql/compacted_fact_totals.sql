-- The totals of the fact tables, whose files hold exactly their rows once they are compacted.
-- uses: stored_results, stored_qualifying, stored_lap_times, stored_pit_stops
WITH facts AS (
    SELECT 'results' AS table_name, race_id, milliseconds AS value FROM stored_results
    UNION ALL SELECT 'pit_stops', race_id, milliseconds FROM stored_pit_stops
    UNION ALL SELECT 'lap_times', race_id, milliseconds FROM stored_lap_times
    UNION ALL SELECT 'qualifying', race_id, position FROM stored_qualifying
)
SELECT table_name, count(*) AS row_count, count(DISTINCT race_id) AS races,
       count(*) AS rows_in_files, sum(value)::BIGINT AS value_sum
FROM facts
GROUP BY table_name
