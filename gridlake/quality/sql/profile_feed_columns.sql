-- Counts, mean, spread and range of the main numeric fields.
WITH cells (table_name, column_name, value) AS (
    SELECT 'circuits', unnest(['lat', 'lng', 'alt']), unnest([lat, lng, alt::DOUBLE]) FROM circuits
    UNION ALL
    SELECT 'races', unnest(['year', 'round']), unnest([year::DOUBLE, round]) FROM races
    UNION ALL
    SELECT 'results', unnest(['grid', 'position', 'points', 'laps', 'milliseconds']),
           unnest([grid::DOUBLE, position, points::DOUBLE, laps, milliseconds])
    FROM results
    UNION ALL
    SELECT 'lap_times', unnest(['lap', 'position', 'milliseconds']),
           unnest([lap::DOUBLE, position, milliseconds])
    FROM lap_times
)
SELECT table_name, column_name, count(value) AS value_count, count(*) - count(value) AS null_count,
       avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, max(value) AS max_value
FROM cells
GROUP BY ALL
