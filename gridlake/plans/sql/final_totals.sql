-- Control totals of the twelve tables after every delivery.
-- uses: stored_tables, stored_circuits, stored_races, stored_constructors, stored_drivers
-- uses: stored_results, stored_pit_stops, stored_lap_times, stored_qualifying
-- uses: stored_race_results, driver_standings, constructor_standings, calculated_race_results
WITH totals (table_name, row_count, points_sum) AS (
    SELECT 'circuits', count(*), NULL::DOUBLE FROM stored_circuits
    UNION ALL SELECT 'races', count(*), NULL FROM stored_races
    UNION ALL SELECT 'constructors', count(*), NULL FROM stored_constructors
    UNION ALL SELECT 'drivers', count(*), NULL FROM stored_drivers
    UNION ALL SELECT 'results', count(*), sum(points::DOUBLE) FROM stored_results
    UNION ALL SELECT 'pit_stops', count(*), NULL FROM stored_pit_stops
    UNION ALL SELECT 'lap_times', count(*), NULL FROM stored_lap_times
    UNION ALL SELECT 'qualifying', count(*), NULL FROM stored_qualifying
    UNION ALL SELECT 'race_results', count(*), sum(points::DOUBLE) FROM stored_race_results
    UNION ALL SELECT 'driver_standings', count(*), sum(total_points) FROM driver_standings
    UNION ALL SELECT 'constructor_standings', count(*), sum(total_points) FROM constructor_standings
    UNION ALL
    SELECT 'calculated_race_results', count(*), sum(points::DOUBLE) FROM calculated_race_results
)
SELECT layer, table_name, row_count, points_sum FROM stored_tables JOIN totals USING (table_name)
