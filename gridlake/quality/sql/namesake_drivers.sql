-- Names held by several drivers, and the races in which two of them met.
-- uses: latest_drivers
WITH meetings AS (
    SELECT d.full_name, r.raceId
    FROM results r JOIN latest_drivers d USING (driverId)
    GROUP BY ALL HAVING count(DISTINCT driverId) > 1
)
SELECT full_name AS driver_name, count(*) AS drivers, min(driverId) AS first_driver_id,
       count(DISTINCT nationality) AS nationalities,
       (SELECT count(*) FROM meetings m WHERE m.full_name = d.full_name) AS shared_races
FROM latest_drivers d
WHERE full_name IS NOT NULL
GROUP BY full_name
HAVING count(*) > 1
