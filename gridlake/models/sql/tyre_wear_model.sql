-- The slope of lap time on tyre age per circuit, after centring each car's clean laps.
-- uses: stint_laps, latest_races
WITH clean AS (
    SELECT * FROM stint_laps
    QUALIFY lap > 1 AND NOT is_pit_lap AND milliseconds::BIGINT * 100
        <= min(milliseconds::BIGINT) OVER (PARTITION BY race_id, driver_id) * 107
), centred AS (
    SELECT race_id, driver_id, tyre_age - avg(tyre_age) OVER car AS x,
           milliseconds - avg(milliseconds) OVER car AS y
    FROM clean
    WINDOW car AS (PARTITION BY race_id, driver_id)
)
SELECT a.circuitId AS circuit_id, count(DISTINCT (race_id, driver_id)) AS cars,
       count(*) AS clean_laps, sum(x * y) / nullif(sum(x * x), 0) AS wear_ms_per_lap
FROM centred JOIN latest_races a ON a.raceId = race_id
GROUP BY ALL
