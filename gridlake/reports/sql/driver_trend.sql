-- Every season of the drivers ranked tenth or better.
-- uses: driver_seasons, ranked_drivers
SELECT s.*, s.total_points / s.total_races AS avg_points
FROM driver_seasons s JOIN ranked_drivers r USING (driver_name)
WHERE r.driver_rank <= 10
