-- The scored finishes of each driver name in each season.
-- uses: calculated_race_results
SELECT race_year, driver_name, count(*) AS total_races,
       sum(calculated_points)::BIGINT AS total_points
FROM calculated_race_results
GROUP BY ALL
