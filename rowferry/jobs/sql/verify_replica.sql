WITH source_top AS (SELECT id FROM forum_posts GROUP BY id ORDER BY max(score) DESC, id LIMIT 10),
target_top AS (SELECT id FROM replica_posts GROUP BY id ORDER BY max(score) DESC, id LIMIT 10),
source_columns AS (SELECT column_name, column_type FROM (DESCRIBE forum_posts)),
target_columns AS (SELECT column_name, column_type FROM (DESCRIBE replica_posts)),
checks(check_name, source_value, target_value) AS (
    SELECT 'row_count', count(*), (SELECT count(*) FROM replica_posts) FROM forum_posts
    UNION ALL
    SELECT 'distinct_ids', count(DISTINCT id), (SELECT count(DISTINCT id) FROM replica_posts)
    FROM forum_posts
    UNION ALL
    SELECT 'max_id', coalesce(max(id), 0), (SELECT coalesce(max(id), 0) FROM replica_posts)
    FROM forum_posts
    UNION ALL
    SELECT 'columns', count(*), (SELECT count(*) FROM source_columns NATURAL JOIN target_columns)
    FROM source_columns
    UNION ALL
    SELECT 'top_ten', count(*), (SELECT count(*) FROM source_top NATURAL JOIN target_top)
    FROM source_top
)
SELECT *, source_value = target_value AS passed FROM checks
