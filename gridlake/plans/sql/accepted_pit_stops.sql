-- The distinct pit stops of each delivery, less those that share a null-free key within it.
SELECT *, driverId IS NULL OR stop IS NULL AS keyless
FROM (SELECT DISTINCT * FROM pit_stops)
QUALIFY keyless OR count(*) OVER (PARTITION BY file_date, raceId, driverId, stop) = 1
