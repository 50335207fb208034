-- Drivers with 50 or more scored finishes in 2011 to 2020.
-- uses: driver_seasons
SELECT driver_name, sum(s.total_races)::BIGINT AS total_races,
       sum(s.total_points)::BIGINT AS total_points,
       sum(s.total_points) / sum(s.total_races) AS avg_points
FROM driver_seasons s
WHERE race_year BETWEEN 2011 AND 2020
GROUP BY driver_name
HAVING sum(s.total_races) >= 50
