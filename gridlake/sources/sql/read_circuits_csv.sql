-- Uploaded circuits, typed.
-- uses: uploaded_csv_fields
SELECT integers[1] AS circuitId, texts[2] AS circuitRef, texts[3] AS name, texts[4] AS location,
       texts[5] AS country,
       TRY_CAST(texts[6] AS DOUBLE) AS lat, TRY_CAST(texts[7] AS DOUBLE) AS lng,
       TRY_CAST(integers[8] AS INT) AS alt, texts[9] AS url, file_date
FROM uploaded_csv_fields
WHERE feed = 'circuits' AND filled_no > 1
