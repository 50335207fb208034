-- The cars of every Lantern Finale of 2020.
-- uses: stored_race_results
SELECT * EXCLUDE (race_year, race_name, file_date)
FROM stored_race_results
WHERE race_year = 2020 AND race_name = 'Lantern Finale'
