-- Each car's passes, from comparing every two cars on every lap.
-- uses: current_laps, stored_pit_stops
WITH contests AS (
    SELECT l.race_id, l.driver_id, l.lap, p.position AS old, l.position AS new
    FROM (FROM current_laps ANTI JOIN stored_pit_stops USING (race_id, driver_id, lap)) l
    JOIN current_laps p ON p.race_id = l.race_id AND p.driver_id = l.driver_id
                       AND p.lap = l.lap::BIGINT - 1
    WHERE l.position IS NOT NULL AND p.position IS NOT NULL
), passes AS (
    SELECT a.race_id, a.driver_id, count(DISTINCT a.lap) AS contested,
           count(*) FILTER (a.old > b.old AND a.new < b.new) AS made,
           count(*) FILTER (a.old < b.old AND a.new > b.new) AS suffered
    FROM contests a JOIN contests b USING (race_id, lap)
    GROUP BY ALL
)
SELECT race_id, driver_id, coalesce(contested, 0) AS contested_laps,
       coalesce(made, 0) AS passes_made, coalesce(suffered, 0) AS times_passed
FROM (SELECT DISTINCT race_id, driver_id FROM current_laps)
LEFT JOIN passes USING (race_id, driver_id)
