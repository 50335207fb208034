-- Each CSV line as a list of `texts`, and as `integers` where a text is one.
-- uses: uploaded_lines
WITH split AS (
    SELECT feed, fileId, file_date::VARCHAR AS file_date, filled_no,
           [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS texts
    FROM uploaded_lines
    WHERE feed IN ('circuits', 'races', 'lap_times')
)
SELECT *, [CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END
           FOR t IN texts] AS integers
FROM split
