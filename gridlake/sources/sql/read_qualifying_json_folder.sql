-- Uploaded qualifying rows, typed, with their file's name.
-- uses: uploaded_json_records
SELECT integers['qualifyId'] AS qualifyId, integers['raceId'] AS raceId,
       integers['driverId'] AS driverId, integers['constructorId'] AS constructorId,
       TRY_CAST(integers['number'] AS INT) AS number,
       TRY_CAST(integers['position'] AS INT) AS position,
       record ->> 'q1' AS q1, record ->> 'q2' AS q2, record ->> 'q3' AS q3,
       file_name, file_date::VARCHAR AS file_date
FROM uploaded_json_records
WHERE feed = 'qualifying'
