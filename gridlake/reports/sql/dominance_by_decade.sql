-- Scores per decade and team, per decade and overall, each as a share of the level above.
-- uses: calculated_race_results
WITH scores AS (
    SELECT (floor((race_year - 1) / 10) * 10 + 1)::INT AS decade, team_name,
           calculated_points AS score
    FROM calculated_race_results
)
SELECT 'team' AS level, decade, team_name, count(*) AS total_races,
       sum(score)::BIGINT AS total_points, avg(score) AS avg_points,
       sum(score) / sum(sum(score)) OVER (PARTITION BY decade) AS share
FROM scores GROUP BY decade, team_name
UNION ALL
SELECT 'decade', decade, NULL, count(*), sum(score)::BIGINT, avg(score),
       sum(score) / sum(sum(score)) OVER ()
FROM scores GROUP BY decade
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(score)::BIGINT, avg(score), 1
FROM scores HAVING count(*) > 0
