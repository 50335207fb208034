-- The twelve stored tables and their layers.
SELECT 'processed' AS layer,
       unnest(['circuits', 'races', 'constructors', 'drivers',
               'results', 'pit_stops', 'lap_times', 'qualifying']) AS table_name
UNION ALL
SELECT 'presentation',
       unnest(['race_results', 'driver_standings', 'constructor_standings',
               'calculated_race_results'])
