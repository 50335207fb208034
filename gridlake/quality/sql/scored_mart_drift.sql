-- Cars on which the merged scored mart and the current results disagree.
-- uses: calculated_race_results, calendar_results, latest_drivers, latest_constructors
WITH expected AS (
    SELECT r.driverId AS driver_id, r.raceId AS race_id, r.position, r.race_year,
           t.name AS team_name, d.full_name AS driver_name
    FROM calendar_results r
    JOIN latest_drivers d USING (driverId)
    JOIN latest_constructors t USING (constructorId)
    WHERE r.position <= 10
)
SELECT driver_id, race_id,
       CASE WHEN e.position IS NULL THEN 'stale_row'
            WHEN m.position IS NULL THEN 'missing_row'
            WHEN m.position <> e.position OR m.race_year <> e.race_year
              OR m.team_name IS DISTINCT FROM e.team_name
              OR m.driver_name IS DISTINCT FROM e.driver_name THEN 'stale_values' END AS problem,
       m.calculated_points AS stored_score, 11 - e.position AS expected_score
FROM calculated_race_results m FULL JOIN expected e USING (driver_id, race_id)
WHERE problem IS NOT NULL
