-- The current results of races on the newest calendar.
-- uses: current_results, latest_races
SELECT r.*, c.year AS race_year, c.round, c.circuitId
FROM current_results r JOIN latest_races c USING (raceId)
