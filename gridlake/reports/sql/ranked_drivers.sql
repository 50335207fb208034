-- Drivers with 50 or more scored finishes in 2011 to 2020, ranked by their mean score.
-- uses: dominant_drivers
SELECT *, rank() OVER (ORDER BY avg_points DESC)::INT AS driver_rank FROM dominant_drivers
