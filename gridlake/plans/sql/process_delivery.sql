-- Control totals after the delivery of 2021-03-21 alone.
-- uses: single_delivery_totals
SELECT layer, table_name,
       coalesce(sum(row_count) FILTER (file_date = DATE '2021-03-21'), 0)::BIGINT AS row_count,
       sum(points_sum) FILTER (file_date = DATE '2021-03-21') AS points_sum
FROM single_delivery_totals
GROUP BY layer, table_name
