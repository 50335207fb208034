-- For each race, all results of the last delivery that mentions it.
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, position, points, r.file_date::VARCHAR AS file_date
FROM results r
QUALIFY r.file_date = max(r.file_date) OVER (PARTITION BY raceId)
