-- The stored top-ten results, scored and named by the newest snapshots.
-- uses: stored_results, latest_races, latest_drivers, latest_constructors
SELECT a.year AS race_year, t.name AS team_name, d.full_name AS driver_name, r.position, r.points,
       11 - r.position AS calculated_points
FROM stored_results r
JOIN latest_races a ON a.raceId = r.race_id
JOIN latest_drivers d ON d.driverId = r.driver_id
JOIN latest_constructors t ON t.constructorId = r.constructor_id
WHERE r.position <= 10
