-- The laps that each delivery repeats, inserts, changes or leaves unchanged.
WITH versions AS (
    SELECT *, count(*) AS copies FROM lap_times GROUP BY ALL
), compared AS (
    SELECT v.*, p.file_date IS NULL AS is_new,
           v.position IS NOT DISTINCT FROM p.position AND v.time IS NOT DISTINCT FROM p.time
               AND v.milliseconds IS NOT DISTINCT FROM p.milliseconds AS same
    FROM versions v
    ASOF LEFT JOIN versions p ON p.raceId = v.raceId AND p.driverId = v.driverId AND p.lap = v.lap
                             AND v.file_date > p.file_date
)
SELECT file_date::VARCHAR AS file_date, sum(copies)::BIGINT AS rows_read,
       (sum(copies) - count(*))::BIGINT AS repeats, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new AND NOT same) AS changed,
       count(*) FILTER (NOT is_new AND same) AS unchanged, count(DISTINCT raceId) AS races_touched
FROM compared
GROUP BY ALL
