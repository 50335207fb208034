-- Control totals of marts built from the results of 2021-04-18 alone.
-- uses: accepted_race_results, looked_up_results
WITH mart AS (SELECT * FROM accepted_race_results WHERE file_date = DATE '2021-04-18')
SELECT 'race_results' AS table_name, count(*) AS row_count, count(DISTINCT race_year) AS seasons,
       sum(points::DOUBLE) AS points_sum
FROM mart
UNION ALL
SELECT 'driver_standings', count(DISTINCT (race_year, driver_name, driver_nationality)),
       count(DISTINCT race_year), sum(points::DOUBLE)
FROM mart
UNION ALL
SELECT 'constructor_standings', count(DISTINCT (race_year, team)), count(DISTINCT race_year),
       sum(points::DOUBLE)
FROM mart
UNION ALL
SELECT 'calculated_race_results', count(*), count(DISTINCT race_year), sum(trunc(points)::DOUBLE)
FROM looked_up_results
WHERE file_date = DATE '2021-04-18' AND position <= 10 AND has_race AND has_driver AND has_team
