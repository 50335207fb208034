-- Every row that any delivery merges into the reporting mart.
-- uses: looked_up_results
SELECT raceId AS race_id, race_year, race_name, race_timestamp AS race_date, circuit_location,
       driver_name, driver_number, driver_nationality, team, grid, fastestLap AS fastest_lap,
       "time" AS race_time, points, position, file_date
FROM looked_up_results
WHERE has_race AND has_circuit AND has_driver AND has_team
QUALIFY driver_name IS NULL OR count(*) OVER (PARTITION BY file_date, raceId, driver_name) = 1
