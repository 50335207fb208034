-- The timing board once every lap has arrived.
-- uses: current_laps
SELECT race_id, driver_id, count(*) AS laps_seen, max(lap) AS last_lap,
       last(position ORDER BY lap) AS last_position,
       greatest(max(lap), 0) - count(*) FILTER (lap > 0) AS missing_laps,
       min(milliseconds) AS best_ms, sum(milliseconds)::BIGINT AS total_ms
FROM current_laps
GROUP BY ALL
