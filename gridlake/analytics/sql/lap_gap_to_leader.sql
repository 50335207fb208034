-- Elapsed time, place and gaps of each car on each lap of its unbroken trace.
-- uses: current_laps
WITH trace AS (
    SELECT race_id, driver_id, lap, (sum(milliseconds) OVER so_far)::BIGINT AS elapsed_ms
    FROM current_laps
    WHERE lap >= 1
    WINDOW so_far AS (PARTITION BY race_id, driver_id ORDER BY lap)
    QUALIFY count(milliseconds) OVER so_far = lap
)
SELECT *, (row_number() OVER field)::INT AS place,
       elapsed_ms - min(elapsed_ms) OVER field AS gap_ms,
       elapsed_ms - lag(elapsed_ms) OVER field AS interval_ms
FROM trace
WINDOW field AS (PARTITION BY race_id, lap ORDER BY elapsed_ms, driver_id)
