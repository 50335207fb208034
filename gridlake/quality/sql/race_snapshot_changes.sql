-- Races added, removed, or changed in season, circuit or date between consecutive calendars.
WITH steps AS (
    SELECT file_date AS later, lag(file_date) OVER (ORDER BY file_date) AS earlier
    FROM (SELECT DISTINCT file_date FROM races)
    QUALIFY earlier IS NOT NULL
)
SELECT raceId AS race_id, later::VARCHAR AS file_date,
       CASE WHEN o.file_date IS NULL THEN 'added'
            WHEN n.file_date IS NULL THEN 'removed'
            WHEN o.year <> n.year OR o.circuitId <> n.circuitId OR o.date IS DISTINCT FROM n.date
              THEN 'changed' END AS change,
       o.year AS old_race_year, n.year AS new_race_year,
       o.circuitId AS old_circuit_id, n.circuitId AS new_circuit_id,
       o.date AS old_date, n.date AS new_date
FROM (SELECT * FROM races JOIN steps ON file_date = earlier) o
FULL JOIN (SELECT * FROM races JOIN steps ON file_date = later) n USING (raceId, later)
WHERE change IS NOT NULL
