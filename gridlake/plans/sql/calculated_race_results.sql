-- Scored top-ten finishes: names from a car's first such delivery, the score from its last.
-- uses: looked_up_results
WITH versions AS (
    SELECT *, row_number() OVER (car ORDER BY file_date) AS version, count(*) OVER car AS sent
    FROM looked_up_results
    WHERE position <= 10 AND has_race AND has_driver AND has_team
    WINDOW car AS (PARTITION BY raceId, driverId)
)
SELECT f.race_year, f.team AS team_name, f.driverId AS driver_id, f.driver_name,
       f.raceId AS race_id, l.position, trunc(l.points)::INT AS points,
       11 - l.position AS calculated_points,
       f.file_date + TIME '22:00:00' AS created_date,
       CASE WHEN l.sent > 1 THEN l.file_date + TIME '22:00:00' END AS updated_date
FROM versions f JOIN versions l ON l.raceId = f.raceId AND l.driverId = f.driverId
WHERE f.version = 1 AND l.version = l.sent
