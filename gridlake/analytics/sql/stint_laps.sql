-- The current laps, each with its stint, its tyre age and whether it ends in a stop.
-- uses: current_laps, stored_pit_stops
SELECT l.race_id, l.driver_id, l.lap, l.milliseconds,
       (1 + count(DISTINCT p.lap) FILTER (p.lap < l.lap))::INT AS stint,
       l.lap - coalesce(max(p.lap) FILTER (p.lap < l.lap), 0) AS tyre_age,
       count(*) FILTER (p.lap = l.lap) > 0 AS is_pit_lap
FROM current_laps l LEFT JOIN stored_pit_stops p USING (race_id, driver_id)
GROUP BY l.race_id, l.driver_id, l.lap, l.milliseconds
