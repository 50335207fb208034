-- Each car's best valid qualifying time, and its gap to the race's fastest.
WITH cars AS (
    SELECT raceId, driverId,
           [split_part(q, ':', 1)::INT * 60000 + replace(split_part(q, ':', 2), '.', '')::INT
            FOR q IN [q1, q2, q3]
            IF regexp_full_match(q, '[0-9]{1,2}:[0-5][0-9]\.[0-9]{3}')] AS times
    FROM qualifying
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date DESC, qualifyId) = 1
)
SELECT raceId AS race_id, driverId AS driver_id, len(times)::INT AS sessions,
       list_min(times) AS best_ms, best_ms - min(best_ms) OVER (PARTITION BY raceId) AS gap_ms,
       CASE WHEN best_ms IS NOT NULL
            THEN rank() OVER (PARTITION BY raceId ORDER BY best_ms NULLS LAST)::INT END AS time_rank
FROM cars
