-- Uploaded pit stops, typed.
-- uses: uploaded_json_records
SELECT integers['raceId'] AS raceId, integers['driverId'] AS driverId, record ->> 'stop' AS stop,
       TRY_CAST(integers['lap'] AS INT) AS lap, record ->> 'time' AS "time",
       record ->> 'duration' AS duration, TRY_CAST(integers['milliseconds'] AS INT) AS milliseconds,
       file_date::VARCHAR AS file_date
FROM uploaded_json_records
WHERE feed = 'pit_stops'
