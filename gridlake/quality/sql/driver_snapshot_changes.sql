-- Drivers added, removed or changed between consecutive snapshots.
-- uses: named_drivers
WITH steps AS (
    SELECT file_date AS later, lag(file_date) OVER (ORDER BY file_date) AS earlier
    FROM (SELECT DISTINCT file_date FROM drivers)
    QUALIFY earlier IS NOT NULL
)
SELECT driverId AS driver_id, later::VARCHAR AS file_date,
       CASE WHEN o.file_date IS NULL THEN 'added'
            WHEN n.file_date IS NULL THEN 'removed'
            WHEN o.full_name IS DISTINCT FROM n.full_name OR o.number IS DISTINCT FROM n.number
              OR o.nationality IS DISTINCT FROM n.nationality THEN 'changed' END AS change,
       o.full_name AS old_name, n.full_name AS new_name,
       o.number AS old_number, n.number AS new_number,
       o.nationality AS old_nationality, n.nationality AS new_nationality
FROM (SELECT * FROM named_drivers JOIN steps ON file_date = earlier) o
FULL JOIN (SELECT * FROM named_drivers JOIN steps ON file_date = later) n USING (driverId, later)
WHERE change IS NOT NULL
