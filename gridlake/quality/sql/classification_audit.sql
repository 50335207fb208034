-- Races whose places are shared, have gaps, or lack a single winner.
-- uses: current_results
WITH cars AS (
    SELECT raceId, position, count(*) OVER (PARTITION BY raceId, position) AS sharers
    FROM current_results
)
SELECT raceId AS race_id, count(*) AS entries, count(*) FILTER (position = 1) AS winners,
       count(DISTINCT position) FILTER (position >= 1 AND sharers > 1) AS shared_places,
       coalesce(max(position) FILTER (position >= 1), 0)
           - count(DISTINCT position) FILTER (position >= 1) AS missing_places
FROM cars
GROUP BY raceId
HAVING winners <> 1 OR shared_places > 0 OR missing_places > 0
