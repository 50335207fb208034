-- Uploaded calendars, typed.
-- uses: uploaded_csv_fields
SELECT integers[1] AS raceId, TRY_CAST(integers[2] AS INT) AS year,
       TRY_CAST(integers[3] AS INT) AS round, integers[4] AS circuitId, texts[5] AS name,
       TRY_CAST(regexp_extract(texts[6], '^\d{4}-\d\d-\d\d$') AS DATE) AS "date",
       texts[7] AS "time", texts[8] AS url, file_date
FROM uploaded_csv_fields
WHERE feed = 'races' AND filled_no > 1
