WITH
-- include forum_rows
SELECT table_name,
       CASE
           WHEN table_name LIKE '%types' THEN 1
           WHEN table_name = 'forum_users' THEN 2
           WHEN table_name IN ('forum_badges', 'forum_posts') THEN 3
           ELSE 4
       END AS load_level,
       row_count AS target_rows, null_values, empty_strings, latest_created_at, next_id
FROM forum_totals
