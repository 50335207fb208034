-- Cars with more than one stored result.
-- uses: stored_results
SELECT race_id, driver_id, count(*) AS row_count
FROM stored_results
GROUP BY ALL
HAVING row_count > 1
