-- The processed calendar, less the load time.
-- uses: latest_races
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id,
       nullif(name, '') AS name, race_timestamp
FROM latest_races
