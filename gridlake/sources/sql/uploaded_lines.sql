-- The non-blank lines of every upload, numbered among all lines and among the non-blank ones.
WITH split AS (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM landing_files)
SELECT *, row_number() OVER (PARTITION BY fileId ORDER BY line_no) AS filled_no
FROM (SELECT fileId, feed, file_date, unnest(lines) AS line,
             generate_subscripts(lines, 1)::INT AS line_no
      FROM split)
WHERE NOT regexp_full_match(line, ' *')
