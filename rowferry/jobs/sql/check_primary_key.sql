WITH candidates(table_name, key_value, has_null) AS (
    SELECT 'replica_posts', concat(id), id IS NULL FROM replica_posts
    UNION ALL
    SELECT 'forum_votes', concat(post_id, ',', user_id, ',', vote_type_id),
           post_id IS NULL OR user_id IS NULL OR vote_type_id IS NULL
    FROM forum_votes
)
SELECT table_name, key_value, count(*) AS row_count,
       if(has_null, 'null_part', 'duplicate') AS violation
FROM candidates
GROUP BY table_name, key_value, has_null
HAVING has_null OR count(*) > 1
