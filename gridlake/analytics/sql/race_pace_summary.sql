-- Each car's race, summed up from its laps.
-- uses: current_laps
SELECT l.race_id, l.driver_id, count(*) AS laps, count(*) FILTER (l.position = 1) AS laps_led,
       min(l.milliseconds) AS best_ms,
       first(l.lap ORDER BY l.milliseconds, l.lap) FILTER (l.milliseconds IS NOT NULL) AS best_lap,
       median(l.milliseconds::DOUBLE) AS median_ms, stddev_samp(l.milliseconds) AS stddev_ms,
       sum(CASE WHEN p.position > l.position THEN p.position - l.position ELSE 0 END)::BIGINT
           AS places_gained
FROM current_laps l
LEFT JOIN current_laps p ON p.race_id = l.race_id AND p.driver_id = l.driver_id
                        AND p.lap = l.lap - 1
GROUP BY l.race_id, l.driver_id
