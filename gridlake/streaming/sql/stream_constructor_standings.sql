-- Team standings from the current results and the newest snapshots.
-- uses: calendar_results, latest_constructors
SELECT race_year, t.name AS team,
       sum(points::DOUBLE) AS total_points, count(*) FILTER (position = 1) AS wins,
       rank() OVER (PARTITION BY race_year
                    ORDER BY total_points DESC NULLS LAST, wins DESC)::INT AS rank
FROM calendar_results JOIN latest_constructors t USING (constructorId)
GROUP BY race_year, t.name
