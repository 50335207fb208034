-- Uploaded results, typed.
-- uses: uploaded_json_records
SELECT integers['resultId'] AS resultId, integers['raceId'] AS raceId,
       integers['driverId'] AS driverId, integers['constructorId'] AS constructorId,
       TRY_CAST(integers['number'] AS INT) AS number, TRY_CAST(integers['grid'] AS INT) AS grid,
       TRY_CAST(integers['position'] AS INT) AS position, record ->> 'positionText' AS positionText,
       TRY_CAST(integers['positionOrder'] AS INT) AS positionOrder, numbers['points'] AS points,
       TRY_CAST(integers['laps'] AS INT) AS laps, record ->> 'time' AS "time",
       TRY_CAST(integers['milliseconds'] AS INT) AS milliseconds,
       TRY_CAST(integers['fastestLap'] AS INT) AS fastestLap,
       TRY_CAST(integers['rank'] AS INT) AS rank, record ->> 'fastestLapTime' AS fastestLapTime,
       numbers['fastestLapSpeed'] AS fastestLapSpeed, record ->> 'statusId' AS statusId,
       file_date::VARCHAR AS file_date
FROM uploaded_json_records
WHERE feed = 'results'
