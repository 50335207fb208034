-- The number of rows in each delivery of each feed.
SELECT 'circuits' AS table_name, file_date, count(*) AS rows_read FROM circuits GROUP BY 2
UNION ALL SELECT 'races', file_date, count(*) FROM races GROUP BY 2
UNION ALL SELECT 'constructors', file_date, count(*) FROM constructors GROUP BY 2
UNION ALL SELECT 'drivers', file_date, count(*) FROM drivers GROUP BY 2
UNION ALL SELECT 'results', file_date, count(*) FROM results GROUP BY 2
UNION ALL SELECT 'pit_stops', file_date, count(*) FROM pit_stops GROUP BY 2
UNION ALL SELECT 'lap_times', file_date, count(*) FROM lap_times GROUP BY 2
UNION ALL SELECT 'qualifying', file_date, count(*) FROM qualifying GROUP BY 2
