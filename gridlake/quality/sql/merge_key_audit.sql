-- Pit stop keys that are null, ambiguous or repeated within a delivery.
WITH keys AS (
    SELECT file_date, raceId, driverId, stop, count(*) AS row_count,
           count(DISTINCT (lap, "time", duration, milliseconds)) AS distinct_rows
    FROM pit_stops GROUP BY ALL
)
SELECT file_date::VARCHAR AS file_date, raceId AS race_id, driverId AS driver_id, stop,
       CASE WHEN driverId IS NULL OR stop IS NULL THEN 'null_key'
            WHEN distinct_rows > 1 THEN 'conflict'
            WHEN row_count > 1 THEN 'repeat' END AS problem,
       row_count, distinct_rows
FROM keys
WHERE problem IS NOT NULL
