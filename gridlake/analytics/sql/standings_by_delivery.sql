-- The teams' tables after each delivery, with the rank after the delivery before.
-- uses: accepted_race_results
WITH deliveries AS (
    SELECT file_date AS as_of, row_number() OVER (ORDER BY file_date) AS delivery
    FROM (SELECT DISTINCT file_date FROM results)
), marts AS (
    SELECT * FROM accepted_race_results JOIN deliveries ON file_date <= as_of
    QUALIFY driver_name IS NULL
         OR file_date = max(file_date) OVER (PARTITION BY as_of, race_id, driver_name)
), ranked AS (
    SELECT delivery, as_of, race_year, team,
           sum(points::DOUBLE) AS total_points, count(*) FILTER (position = 1) AS wins,
           rank() OVER (PARTITION BY delivery, race_year
                        ORDER BY total_points DESC NULLS LAST, wins DESC)::INT AS rank
    FROM marts GROUP BY delivery, as_of, race_year, team
)
SELECT n.as_of::VARCHAR AS file_date, n.race_year, n.team, n.total_points, n.wins, n.rank,
       o.rank AS previous_rank
FROM ranked n
LEFT JOIN ranked o ON o.delivery = n.delivery - 1 AND o.race_year = n.race_year
                  AND o.team IS NOT DISTINCT FROM n.team
