-- One result per delivery, race and driver: the one with the lowest id.
SELECT * FROM results
QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
