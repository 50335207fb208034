-- The stored results after the earliest delivery is loaded again on top of all others.
-- uses: delivered_results
WITH versions AS (
    SELECT *, file_date = (SELECT min(file_date) FROM results) AS reloaded FROM delivered_results
)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, position, points, v.file_date::VARCHAR AS file_date,
       reloaded AND count(*) OVER same_key > 1 AS rolled_back
FROM versions v
WINDOW same_key AS (PARTITION BY resultId, raceId)
QUALIFY row_number() OVER (same_key ORDER BY reloaded DESC, v.file_date DESC) = 1
