-- The teams' table of each season.
-- uses: stored_race_results
SELECT race_year, team,
       sum(points::DOUBLE) AS total_points, count(*) FILTER (position = 1) AS wins,
       rank() OVER (PARTITION BY race_year
                    ORDER BY total_points DESC NULLS LAST, wins DESC)::INT AS rank
FROM stored_race_results
GROUP BY race_year, team
