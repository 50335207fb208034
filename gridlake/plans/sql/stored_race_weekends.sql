-- The weekend mart after all deliveries, less the write time.
-- uses: stored_results, stored_qualifying, stored_lap_times, stored_pit_stops
WITH r AS (
    FROM stored_results
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id
                               ORDER BY file_date DESC, result_id) = 1
), q AS (
    FROM stored_qualifying
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id
                               ORDER BY file_date DESC, qualify_id) = 1
), l AS (
    SELECT race_id, driver_id, count(*) AS n, min(milliseconds) AS ms, max(file_date) AS file_date
    FROM stored_lap_times GROUP BY ALL
), s AS (
    SELECT race_id, driver_id, count(*) AS n, min(lap) AS lap, sum(milliseconds) AS ms,
           max(file_date) AS file_date
    FROM stored_pit_stops WHERE driver_id IS NOT NULL GROUP BY ALL
)
SELECT race_id, driver_id, r.constructor_id, q.position AS qualifying_position, r.grid, r.position,
       r.points, coalesce(l.n, 0) AS laps, l.ms AS best_lap_ms, coalesce(s.n, 0) AS stops,
       s.lap AS first_stop_lap, s.ms::BIGINT AS pit_ms,
       greatest(r.file_date, q.file_date, l.file_date, s.file_date) AS file_date
FROM r
FULL JOIN q USING (race_id, driver_id)
FULL JOIN l USING (race_id, driver_id)
FULL JOIN s USING (race_id, driver_id)
