-- What every table would hold if a delivery were loaded alone into empty layers.
-- uses: stored_tables, delivered_row_counts, delivered_results, accepted_pit_stops, named_drivers
WITH matched AS (
    SELECT r.*, a.year, a.circuitId, d.full_name, d.nationality, t.name AS team
    FROM delivered_results r
    JOIN races a USING (raceId, file_date)
    JOIN named_drivers d USING (driverId, file_date)
    JOIN constructors t USING (constructorId, file_date)
), mart AS (
    SELECT * FROM matched SEMI JOIN circuits USING (circuitId, file_date)
    QUALIFY full_name IS NULL OR count(*) OVER (PARTITION BY file_date, raceId, full_name) = 1
), totals (table_name, file_date, row_count, points_sum) AS (
    SELECT *, NULL::DOUBLE FROM delivered_row_counts
    WHERE table_name IN ('circuits', 'races', 'constructors', 'drivers')
    UNION ALL
    SELECT 'results', file_date, count(*), sum(points::DOUBLE) FROM delivered_results GROUP BY 2
    UNION ALL
    SELECT 'pit_stops', file_date, count(*), NULL FROM accepted_pit_stops GROUP BY 2
    UNION ALL
    SELECT 'lap_times', file_date, count(DISTINCT (raceId, driverId, lap)), NULL
    FROM lap_times GROUP BY 2
    UNION ALL
    SELECT 'qualifying', file_date, count(DISTINCT qualifyId), NULL FROM qualifying GROUP BY 2
    UNION ALL
    SELECT 'race_results', file_date, count(*), sum(points::DOUBLE) FROM mart GROUP BY 2
    UNION ALL
    SELECT 'driver_standings', file_date, count(DISTINCT (year, full_name, nationality)),
           sum(points::DOUBLE)
    FROM mart GROUP BY 2
    UNION ALL
    SELECT 'constructor_standings', file_date, count(DISTINCT (year, team)), sum(points::DOUBLE)
    FROM mart GROUP BY 2
    UNION ALL
    SELECT 'calculated_race_results', file_date, count(*), sum(trunc(points)::DOUBLE)
    FROM matched WHERE position <= 10 GROUP BY 2
)
SELECT * FROM stored_tables
LEFT JOIN totals USING (table_name)
LEFT JOIN delivered_row_counts USING (table_name, file_date)
