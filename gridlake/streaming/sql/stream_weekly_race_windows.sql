-- The distinct cars of each weekly window of race starts.
-- uses: assign_batch_windows
SELECT window_start, window_end, count(DISTINCT (raceId, driverId)) AS entries,
       min(race_timestamp) AS first_start, max(race_timestamp) AS last_start
FROM results JOIN assign_batch_windows ON race_id = raceId
WHERE race_timestamp IS NOT NULL
GROUP BY ALL
