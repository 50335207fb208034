-- Uploaded drivers, typed.
-- uses: uploaded_json_records
SELECT integers['driverId'] AS driverId, record ->> 'driverRef' AS driverRef,
       TRY_CAST(integers['number'] AS INT) AS number, record ->> 'code' AS code,
       record ->> '$.name.forename' AS forename, record ->> '$.name.surname' AS surname,
       TRY_CAST(regexp_extract(record ->> 'dob', '^\d{4}-\d\d-\d\d$') AS DATE) AS dob,
       record ->> 'nationality' AS nationality, record ->> 'url' AS url,
       file_date::VARCHAR AS file_date
FROM uploaded_json_records
WHERE feed = 'drivers'
