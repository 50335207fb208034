-- Each driver's totals and longest run of podiums.
-- uses: calendar_results
WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY driverId
                                 ORDER BY race_year, round NULLS LAST, raceId) AS entry
    FROM calendar_results
), runs AS (
    SELECT driverId, entry - row_number() OVER (PARTITION BY driverId ORDER BY entry) AS run
    FROM entries WHERE position BETWEEN 1 AND 3
), streaks AS (
    SELECT driverId, count(*) AS streak FROM runs GROUP BY driverId, run
)
SELECT driverId AS driver_id, count(*) AS entries, count(*) FILTER (position = 1) AS wins,
       count(*) FILTER (position BETWEEN 1 AND 3) AS podiums,
       sum(coalesce(points, 0)::DOUBLE) AS total_points, count(DISTINCT constructorId) AS teams,
       min(race_year) AS first_season, max(race_year) AS last_season,
       (SELECT coalesce(max(streak), 0) FROM streaks s WHERE s.driverId = e.driverId)
           AS longest_podium_streak
FROM entries e
GROUP BY driverId
