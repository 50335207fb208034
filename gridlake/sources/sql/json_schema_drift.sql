-- The fields and value types seen in JSON-lines uploads.
-- uses: uploaded_json_records
WITH fields AS (
    SELECT feed, file_date, record, unnest(json_keys(record)) AS field
    FROM uploaded_json_records
    WHERE feed IN ('constructors', 'drivers', 'results')
), declared_fields (feed, field) AS (
    SELECT 'constructors', column_name FROM (DESCRIBE constructors)
    UNION ALL SELECT 'drivers', column_name FROM (DESCRIBE drivers)
    UNION ALL SELECT 'results', column_name FROM (DESCRIBE results)
)
SELECT f.feed, f.field,
       CASE json_type(record, f.field)
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS records, min(file_date) AS first_seen,
       bool_or(d.field IS NOT NULL AND d.field <> 'file_date') AS declared
FROM fields f LEFT JOIN declared_fields d ON d.feed = f.feed AND d.field = f.field
GROUP BY 1, 2, 3
