-- Versions of a result that differ from the one before in position, points or team.
-- uses: delivered_results
SELECT n.resultId AS result_id, n.raceId AS race_id, n.driverId AS driver_id,
       n.file_date::VARCHAR AS file_date, o.file_date::VARCHAR AS previous_file_date,
       o.position AS old_position, n.position AS new_position,
       o.points AS old_points, n.points AS new_points,
       o.constructorId AS old_constructor_id, n.constructorId AS new_constructor_id
FROM delivered_results n
ASOF JOIN delivered_results o
    ON o.resultId = n.resultId AND o.raceId = n.raceId AND n.file_date > o.file_date
WHERE o.position IS DISTINCT FROM n.position OR o.points IS DISTINCT FROM n.points
   OR o.constructorId <> n.constructorId
