WITH RECURSIVE broken AS (
    SELECT id FROM forum_posts
    WHERE (parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM forum_posts))
       OR (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM forum_users))
),
doomed(id, depth, broken_id) AS (
    SELECT id, 0, id FROM broken
    UNION ALL
    SELECT reply.id, depth + 1, broken_id
    FROM doomed JOIN forum_posts AS reply ON reply.parent_id = doomed.id
    WHERE reply.id NOT IN (SELECT id FROM broken)
)
SELECT *,
       (SELECT count(*) FROM forum_comments WHERE post_id = doomed.id) AS comment_rows,
       (SELECT count(*) FROM forum_votes WHERE post_id = doomed.id) AS vote_rows
FROM doomed
