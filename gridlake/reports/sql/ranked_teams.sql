-- Teams with 100 or more scored finishes over all seasons, ranked by their mean score.
-- uses: team_seasons
SELECT team_name, sum(s.total_races)::BIGINT AS total_races,
       sum(s.total_points)::BIGINT AS total_points,
       sum(s.total_points) / sum(s.total_races) AS avg_points,
       rank() OVER (ORDER BY avg_points DESC)::INT AS team_rank
FROM team_seasons s
GROUP BY team_name
HAVING sum(s.total_races) >= 100
