WITH
-- include forum_rows
, left_behind AS (
    SELECT 'forum_posts' AS table_name, 1 AS columns,
           count(*) - count(nullif(review_state, '')) AS nulls,
           sum(strlen(review_state))::BIGINT AS bytes
    FROM forum_posts
)
SELECT table_name,
       if(table_name = 'forum_posts', 'truncate', 'create') AS action,
       column_count - coalesce(left_behind.columns, 0) AS column_count,
       row_count AS source_rows,
       row_count AS target_rows,
       null_values + empty_strings - coalesce(left_behind.nulls, 0) AS null_values,
       text_bytes - coalesce(left_behind.bytes, 0) AS text_bytes,
       date_trunc('second', latest_created_at) AS latest_created_at,
       next_id
FROM forum_totals LEFT JOIN left_behind USING (table_name)
