-- Uploaded circuits as text, headers included.
-- uses: uploaded_csv_fields
SELECT texts[1] AS _c0, texts[2] AS _c1, texts[3] AS _c2, texts[4] AS _c3, texts[5] AS _c4,
       texts[6] AS _c5, texts[7] AS _c6, texts[8] AS _c7, texts[9] AS _c8, file_date
FROM uploaded_csv_fields
WHERE feed = 'circuits'
