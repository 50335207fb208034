-- Key values that hold at least one percent of their feed.
WITH keys (key_name, key_value) AS (
    SELECT 'lap_times.raceId', raceId FROM lap_times
    UNION ALL SELECT 'pit_stops.raceId', raceId FROM pit_stops
    UNION ALL SELECT 'results.constructorId', constructorId FROM results
    UNION ALL SELECT 'races.circuitId', circuitId FROM races
)
SELECT key_name, key_value, count(*) AS estimated_rows,
       sum(count(*)) OVER (PARTITION BY key_name)::BIGINT AS total_rows
FROM keys
GROUP BY key_name, key_value
QUALIFY estimated_rows * 100 >= total_rows
