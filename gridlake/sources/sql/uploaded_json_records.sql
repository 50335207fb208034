-- Each JSON line, and each object of a JSON document, as `record`; null where it is unreadable.
-- `integers` and `numbers` map its fields to their values where they are unquoted and of that kind.
-- uses: uploaded_lines
WITH documents AS (
    SELECT *, TRY_CAST(body AS JSON) AS document
    FROM landing_files
    WHERE feed IN ('pit_stops', 'qualifying') AND regexp_matches(body, '\S')
), items AS (
    SELECT feed, file_date, fileId, file_name, unnest(parts) AS item,
           generate_subscripts(parts, 1)::INT AS line_no
    FROM (SELECT *, CASE json_type(document) WHEN 'ARRAY' THEN document -> '$[*]'
                                             ELSE [document] END AS parts
          FROM documents)
), records AS (
    SELECT feed, file_date, fileId, line_no, line,
           CASE WHEN json_type(TRY_CAST(line AS JSON)) = 'OBJECT' THEN line END AS record
    FROM uploaded_lines
    WHERE feed IN ('constructors', 'drivers', 'results')
    UNION ALL BY NAME
    SELECT feed, file_date, fileId, line_no, file_name, item::VARCHAR AS record
    FROM items
    WHERE item IS NULL OR json_type(item) = 'OBJECT'
)
SELECT *,
       map_from_entries([(k, TRY_CAST(json_extract_string(record, k) AS BIGINT))
                         FOR k IN json_keys(record)
                         IF json_type(record, k) IN ('BIGINT', 'UBIGINT')]) AS integers,
       map_from_entries([(k, TRY_CAST(json_extract_string(record, k) AS FLOAT))
                         FOR k IN json_keys(record)
                         IF json_type(record, k) IN ('BIGINT', 'UBIGINT', 'DOUBLE')]) AS numbers
FROM records
