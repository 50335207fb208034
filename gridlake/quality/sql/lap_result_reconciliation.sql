-- Each car's laps against its official result, in races that have laps.
-- uses: current_laps, current_results
WITH timed AS (
    SELECT race_id, driver_id, count(*) AS counted,
           CASE WHEN bool_and(milliseconds IS NOT NULL) THEN sum(milliseconds)::BIGINT END AS lap_ms
    FROM current_laps GROUP BY ALL
), official AS (
    SELECT raceId AS race_id, driverId AS driver_id, resultId, laps, milliseconds
    FROM current_results WHERE raceId IN (SELECT raceId FROM lap_times)
)
SELECT race_id, driver_id, coalesce(counted, 0) AS lap_count, lap_ms, laps AS result_laps,
       milliseconds AS result_ms,
       CASE WHEN resultId IS NULL THEN 'no_result'
            WHEN laps <> lap_count THEN 'lap_count_differs'
            WHEN laps IS NULL OR lap_ms IS NULL OR milliseconds IS NULL THEN 'unchecked'
            WHEN lap_ms <> milliseconds THEN 'time_differs'
            ELSE 'ok' END AS status
FROM timed FULL JOIN official USING (race_id, driver_id)
