-- The drivers' table after every round of each season.
-- uses: calendar_results
SELECT s.race_year, s.round, r.driverId AS driver_id,
       sum(coalesce(r.points, 0)::DOUBLE) AS total_points, count(*) FILTER (r.position = 1) AS wins,
       rank() OVER (PARTITION BY s.race_year, s.round
                    ORDER BY total_points DESC, wins DESC)::INT AS rank
FROM (SELECT DISTINCT race_year, round FROM calendar_results) s
JOIN calendar_results r ON r.race_year = s.race_year AND r.round <= s.round
GROUP BY s.race_year, s.round, r.driverId
