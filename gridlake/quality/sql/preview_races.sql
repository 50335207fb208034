-- The five lowest race ids of each calendar.
SELECT * FROM races QUALIFY row_number() OVER (PARTITION BY file_date ORDER BY raceId) <= 5
