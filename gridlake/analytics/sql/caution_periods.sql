-- The runs of laps in which a race's whole field was slow.
-- uses: current_laps, stored_pit_stops
WITH kept AS (
    FROM current_laps ANTI JOIN stored_pit_stops USING (race_id, driver_id, lap)
    WHERE lap > 1 AND milliseconds > 0
), field AS (
    SELECT race_id, lap, median(milliseconds::DOUBLE) AS field_ms, list(driver_id) AS drivers,
           median(field_ms) OVER (PARTITION BY race_id) AS normal_ms
    FROM kept
    GROUP BY race_id, lap
), slow AS (
    SELECT *, lap - row_number() OVER (PARTITION BY race_id ORDER BY lap) AS run
    FROM field
    WHERE 5 * field_ms > 6 * normal_ms
)
SELECT race_id, min(lap) AS first_lap, max(lap) AS last_lap,
       len(list_distinct(flatten(list(drivers)))) AS cars, normal_ms,
       max(field_ms) AS slowest_ms, sum(field_ms - normal_ms) AS lost_ms
FROM slow
GROUP BY race_id, run, normal_ms
