WITH RECURSIVE seeds AS (SELECT id AS post_id FROM forum_posts WHERE id % 20 = 0),
comments AS (FROM forum_comments SEMI JOIN seeds USING (post_id)),
votes AS (FROM forum_votes SEMI JOIN seeds USING (post_id)),
links AS (FROM forum_links SEMI JOIN seeds USING (post_id)),
named_posts(id) AS (
    (SELECT post_id FROM seeds UNION SELECT related_post_id FROM links)
    UNION
    SELECT parent_id FROM named_posts JOIN forum_posts USING (id)
),
posts AS (FROM forum_posts SEMI JOIN named_posts USING (id)),
users AS (
    SELECT id FROM forum_users
    INTERSECT
    (SELECT user_id FROM posts UNION SELECT user_id FROM comments UNION SELECT user_id FROM votes)
)
SELECT 'forum_users' AS table_name, id FROM users
UNION ALL SELECT 'forum_posts', id FROM posts
UNION ALL SELECT 'forum_comments', id FROM comments
UNION ALL SELECT 'forum_votes', id FROM votes
UNION ALL SELECT 'forum_links', id FROM links
UNION ALL SELECT 'forum_badges', id FROM forum_badges WHERE user_id IN (SELECT id FROM users)
