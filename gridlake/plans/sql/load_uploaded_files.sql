-- What becomes of the records of each uploaded file.
-- uses: uploaded_csv_fields, uploaded_json_records
WITH keyed AS (
    SELECT feed, fileId, filled_no AS place, false AS unreadable,
           CASE feed WHEN 'lap_times' THEN [integers[1], integers[2], TRY_CAST(integers[3] AS INT)]
                     ELSE [integers[1]] END::VARCHAR[] AS key
    FROM uploaded_csv_fields
    WHERE feed = 'lap_times' OR filled_no > 1
    UNION ALL
    SELECT feed, fileId, line_no, record IS NULL,
           [CASE field WHEN 'stop' THEN json_extract_string(record, 'stop')
                       ELSE integers[field]::VARCHAR END
            FOR field IN CASE feed WHEN 'constructors' THEN ['constructorId']
                                   WHEN 'drivers' THEN ['driverId']
                                   WHEN 'results' THEN ['resultId', 'raceId']
                                   WHEN 'qualifying' THEN ['qualifyId', 'raceId']
                                   ELSE ['raceId', 'driverId', 'stop'] END]
    FROM uploaded_json_records
), judged AS (
    SELECT fileId,
           CASE WHEN unreadable THEN 'malformed'
                WHEN list_count(key) < len(key) THEN 'null_key'
                WHEN row_number() OVER (PARTITION BY feed, key
                                        ORDER BY file_date DESC, fileId DESC, place DESC) > 1
                THEN 'superseded' ELSE 'stored' END AS outcome
    FROM keyed JOIN landing_files USING (feed, fileId)
)
SELECT fileId AS file_id, feed,
       CASE WHEN count(outcome) = 0 THEN 'empty'
            WHEN bool_or(outcome IN ('malformed', 'null_key')) THEN 'damaged'
            ELSE 'clean' END AS status,
       count(outcome) AS records,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'null_key') AS null_key,
       count(*) FILTER (outcome = 'superseded') AS superseded,
       count(*) FILTER (outcome = 'stored') AS "stored"
FROM landing_files LEFT JOIN judged USING (fileId)
WHERE feed IN ('circuits', 'races', 'constructors', 'drivers',
               'results', 'pit_stops', 'lap_times', 'qualifying')
GROUP BY fileId, feed
