-- The rows that the delivery of 2021-04-18 brings, and those it leaves in empty tables.
-- uses: single_delivery_totals
SELECT table_name AS feed, 'Success' AS status,
       coalesce(sum(rows_read) FILTER (file_date = DATE '2021-04-18'), 0)::BIGINT AS rows_read,
       coalesce(sum(row_count) FILTER (file_date = DATE '2021-04-18'), 0)::BIGINT AS rows_stored
FROM single_delivery_totals
WHERE layer = 'processed'
GROUP BY table_name
