-- Each delivery's results with whatever the snapshots then in force say about them.
-- uses: delivered_results, timed_races, named_drivers
WITH in_force AS (
    SELECT file_date,
           (SELECT max(s.file_date) FROM races s WHERE s.file_date <= d.file_date) AS of_races,
           (SELECT max(s.file_date) FROM circuits s WHERE s.file_date <= d.file_date) AS of_tracks,
           (SELECT max(s.file_date) FROM drivers s WHERE s.file_date <= d.file_date) AS of_drivers,
           (SELECT max(s.file_date) FROM constructors s WHERE s.file_date <= d.file_date)
               AS of_teams
    FROM (SELECT DISTINCT file_date FROM results) d
)
SELECT r.*,
       a.year AS race_year, nullif(a.name, '') AS race_name, a.race_timestamp,
       nullif(c.location, '') AS circuit_location,
       d.full_name AS driver_name, d.number AS driver_number, d.nationality AS driver_nationality,
       t.name AS team,
       a.raceId IS NOT NULL AS has_race, c.circuitId IS NOT NULL AS has_circuit,
       d.driverId IS NOT NULL AS has_driver, t.constructorId IS NOT NULL AS has_team
FROM delivered_results r
JOIN in_force f ON f.file_date = r.file_date
LEFT JOIN timed_races a ON a.raceId = r.raceId AND a.file_date = f.of_races
LEFT JOIN circuits c ON c.circuitId = a.circuitId AND c.file_date = f.of_tracks
LEFT JOIN named_drivers d ON d.driverId = r.driverId AND d.file_date = f.of_drivers
LEFT JOIN constructors t ON t.constructorId = r.constructorId AND t.file_date = f.of_teams
