-- Outcomes per circuit and band of starting places.
-- uses: calendar_results
SELECT circuitId AS circuit_id,
       CASE WHEN grid IS NULL OR grid < 0 THEN 'unknown' WHEN grid = 0 THEN 'pit_lane'
            WHEN grid = 1 THEN 'pole' WHEN grid <= 10 THEN 'top_ten' ELSE 'back' END AS grid_band,
       count(*) AS entries, count(*) FILTER (position = 1) AS wins,
       count(*) - count(position) AS unclassified, wins / entries AS win_rate,
       avg(CASE WHEN grid >= 1 THEN grid - position END) AS avg_places_gained
FROM calendar_results
GROUP BY circuit_id, grid_band
