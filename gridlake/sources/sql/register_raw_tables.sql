-- The rows, distinct ids and non-null numeric cells of each feed.
SELECT 'circuits' AS table_name, count(*) AS row_count, count(DISTINCT circuitId) AS distinct_ids,
       count(circuitId) + count(lat) + count(lng) + count(alt) AS numeric_values
FROM circuits
UNION ALL
SELECT 'races', count(*), count(DISTINCT raceId),
       count(raceId) + count(year) + count(round) + count(circuitId)
FROM races
UNION ALL
SELECT 'constructors', count(*), count(DISTINCT constructorId), count(constructorId)
FROM constructors
UNION ALL
SELECT 'drivers', count(*), count(DISTINCT driverId), count(driverId) + count(number)
FROM drivers
UNION ALL
SELECT 'results', count(*), count(DISTINCT resultId),
       count(resultId) + count(raceId) + count(driverId) + count(constructorId) + count(number)
       + count(grid) + count(position) + count(positionOrder) + count(points) + count(laps)
       + count(milliseconds) + count(fastestLap) + count(rank) + count(fastestLapSpeed)
FROM results
UNION ALL
SELECT 'pit_stops', count(*), count(DISTINCT raceId),
       count(raceId) + count(driverId) + count(lap) + count(milliseconds)
FROM pit_stops
UNION ALL
SELECT 'lap_times', count(*), count(DISTINCT raceId),
       count(raceId) + count(driverId) + count(lap) + count(position) + count(milliseconds)
FROM lap_times
UNION ALL
SELECT 'qualifying', count(*), count(DISTINCT qualifyId),
       count(qualifyId) + count(raceId) + count(driverId) + count(constructorId) + count(number)
       + count(position)
FROM qualifying
