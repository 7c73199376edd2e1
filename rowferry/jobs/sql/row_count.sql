SELECT 'forum_posts' AS table_name, count(*) AS row_count FROM forum_posts
UNION ALL
SELECT 'replica_posts', count(*) FROM replica_posts
