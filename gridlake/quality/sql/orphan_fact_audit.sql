-- Delivered results with a failed lookup, and whether the newest snapshots would match them.
-- uses: looked_up_results, latest_races, latest_circuits, latest_drivers, latest_constructors
SELECT file_date::VARCHAR AS file_date, resultId AS result_id, raceId AS race_id,
       NOT has_race AS missing_race, has_race AND NOT has_circuit AS missing_circuit,
       NOT has_driver AS missing_driver, NOT has_team AS missing_constructor,
       raceId IN (SELECT raceId FROM latest_races JOIN latest_circuits USING (circuitId))
           AND driverId IN (SELECT driverId FROM latest_drivers)
           AND constructorId IN (SELECT constructorId FROM latest_constructors) AS matches_now
FROM looked_up_results
WHERE NOT (has_race AND has_circuit AND has_driver AND has_team)
