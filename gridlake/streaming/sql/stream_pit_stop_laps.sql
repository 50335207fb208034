-- Every pair of a stop and its lap that were delivered within a week of each other.
SELECT raceId AS race_id, driverId AS driver_id, lap, s.stop, s.milliseconds AS stop_ms,
       s.file_date AS stop_file_date, l.position, l.milliseconds AS lap_ms,
       l.file_date AS lap_file_date, l.milliseconds::BIGINT - s.milliseconds AS driving_ms
FROM (SELECT DISTINCT * FROM pit_stops) s
JOIN (SELECT DISTINCT * FROM lap_times) l USING (raceId, driverId, lap)
WHERE abs(s.file_date - l.file_date) <= 7
