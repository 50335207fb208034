-- Every season of the teams ranked fifth or better.
-- uses: team_seasons, ranked_teams
SELECT s.*, s.total_points / s.total_races AS avg_points
FROM team_seasons s JOIN ranked_teams r USING (team_name)
WHERE r.team_rank <= 5
