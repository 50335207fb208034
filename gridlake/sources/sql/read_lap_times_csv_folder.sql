-- Uploaded laps, typed.
-- uses: uploaded_csv_fields
SELECT integers[1] AS raceId, integers[2] AS driverId, TRY_CAST(integers[3] AS INT) AS lap,
       TRY_CAST(integers[4] AS INT) AS position, texts[5] AS "time",
       TRY_CAST(integers[6] AS INT) AS milliseconds, file_date
FROM uploaded_csv_fields
WHERE feed = 'lap_times'
