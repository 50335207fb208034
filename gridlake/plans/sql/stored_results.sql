-- The processed results, less the load time.
-- uses: delivered_results
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, grid, position, positionText AS position_text,
       positionOrder AS position_order, points, laps, "time", milliseconds,
       fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed,
       'timing_api' AS data_source, r.file_date::VARCHAR AS file_date
FROM delivered_results r
QUALIFY r.file_date = max(r.file_date) OVER (PARTITION BY resultId, raceId)
