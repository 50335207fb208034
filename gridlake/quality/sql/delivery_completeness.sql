-- Each feed's deliveries, and the Sundays between the first and the last on which it did not come.
-- uses: delivered_row_counts, stored_tables
WITH days AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE
               AS file_date
    FROM delivered_row_counts
), due AS (
    SELECT table_name, file_date FROM stored_tables JOIN days ON dayname(file_date) = 'Sunday'
    WHERE layer = 'processed'
), sizes AS (
    SELECT *, lag(rows_read) OVER (PARTITION BY table_name ORDER BY file_date) AS previous
    FROM delivered_row_counts
)
SELECT table_name AS feed, file_date::VARCHAR AS file_date,
       CASE WHEN rows_read IS NULL THEN 'missing'
            WHEN dayname(sizes.file_date) = 'Sunday' THEN 'delivered'
            ELSE 'off_schedule' END AS status,
       coalesce(rows_read, 0) AS row_count, rows_read / previous - 1 AS growth
FROM sizes FULL JOIN due USING (table_name, file_date)
