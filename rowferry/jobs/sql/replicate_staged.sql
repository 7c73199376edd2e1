WITH
-- include forum_rows
SELECT table_name, greatest(1, ceil(row_count / 500000))::INT AS chunks, column_count,
       row_count AS source_rows, row_count AS target_rows,
       null_values + empty_strings AS null_values, text_bytes,
       date_trunc('second', latest_created_at) AS latest_created_at, next_id
FROM forum_totals
