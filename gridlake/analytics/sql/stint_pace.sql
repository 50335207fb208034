-- The extent and pace of each stint.
-- uses: stint_laps
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       min(milliseconds) FILTER (NOT is_pit_lap) AS best_ms,
       avg(milliseconds) FILTER (NOT is_pit_lap) AS avg_ms
FROM stint_laps
GROUP BY ALL
