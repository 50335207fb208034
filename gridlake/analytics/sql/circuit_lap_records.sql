-- Each lap that beat every earlier day at its circuit.
-- uses: current_laps, latest_races
WITH days AS (
    SELECT a.circuitId AS circuit_id, a.date AS race_date, l.race_id, l.driver_id, l.lap,
           l.milliseconds AS record_ms
    FROM current_laps l JOIN latest_races a ON a.raceId = l.race_id
    WHERE l.milliseconds > 0 AND a.date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.circuitId, a.date
                               ORDER BY l.milliseconds, l.race_id, l.driver_id, l.lap) = 1
)
SELECT *, lag(record_ms) OVER circuit - record_ms AS improvement_ms,
       lead(race_date) OVER circuit AS broken_on
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM days e WHERE e.circuit_id = d.circuit_id
                  AND e.race_date < d.race_date AND e.record_ms <= d.record_ms)
WINDOW circuit AS (PARTITION BY circuit_id ORDER BY race_date)
