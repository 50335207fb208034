-- Table sizes after the latest delivery alone, and after the earliest alone.
-- uses: single_delivery_totals
WITH marked AS (
    SELECT *, file_date = max(file_date) OVER () AS latest,
           file_date = min(file_date) OVER () AS earliest
    FROM single_delivery_totals
)
SELECT layer, table_name,
       coalesce(sum(row_count) FILTER (latest), 0)::BIGINT AS rows_before,
       false AS exists_after_reset,
       coalesce(sum(row_count) FILTER (earliest), 0)::BIGINT AS rows_after
FROM marked
GROUP BY layer, table_name
