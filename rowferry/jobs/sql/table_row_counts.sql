WITH
-- include forum_rows
,
-- include table_sizes
SELECT table_name, row_count, size AS expected_rows, row_count - size AS difference,
       row_count / nullif(size, 0) AS ratio
FROM forum_totals LEFT JOIN (FROM source_sizes WHERE db_name = 'forum') USING (table_name)
