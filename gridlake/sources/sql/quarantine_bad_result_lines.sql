-- Uploaded result lines that must not be loaded, and why.
-- uses: uploaded_json_records
SELECT fileId AS file_id, line_no,
       CASE WHEN record IS NULL THEN 'malformed'
            WHEN integers['resultId'] IS NULL OR integers['raceId'] IS NULL
              OR integers['driverId'] IS NULL OR integers['constructorId'] IS NULL THEN 'bad_key'
            WHEN json_type(record, 'points') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
              THEN 'bad_points' END AS reason,
       line
FROM uploaded_json_records
WHERE feed = 'results' AND reason IS NOT NULL
