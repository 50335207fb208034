-- Each season's teams, ranked by their median stop.
-- uses: stored_pit_stops, calendar_results
SELECT r.race_year, r.constructorId AS constructor_id, count(*) AS stops,
       min(p.milliseconds) AS best_ms, median(p.milliseconds::DOUBLE) AS median_ms,
       rank() OVER (PARTITION BY r.race_year ORDER BY median_ms)::INT AS rank
FROM stored_pit_stops p JOIN calendar_results r ON r.raceId = p.race_id AND r.driverId = p.driver_id
WHERE p.milliseconds IS NOT NULL
GROUP BY r.race_year, r.constructorId
