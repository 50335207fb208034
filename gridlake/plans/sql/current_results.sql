-- The one result that counts for each race and driver.
SELECT * FROM results
QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date DESC, resultId) = 1
