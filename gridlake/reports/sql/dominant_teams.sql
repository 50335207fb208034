-- Teams with 100 or more scored finishes in 2011 to 2020.
-- uses: team_seasons
SELECT team_name, sum(s.total_points)::BIGINT AS total_points,
       sum(s.total_points) / sum(s.total_races) AS avg_points
FROM team_seasons s
WHERE race_year BETWEEN 2011 AND 2020
GROUP BY team_name
HAVING sum(s.total_races) >= 100
