WITH relationships(child_table, child_column, parent_table, used) AS (
    SELECT 'forum_posts', 'user_id', 'forum_users', list(user_id) FROM forum_posts
    UNION ALL SELECT 'forum_posts', 'parent_id', 'forum_posts', list(parent_id) FROM forum_posts
    UNION ALL SELECT 'forum_posts', 'post_type_id', 'post_types', list(post_type_id)
    FROM forum_posts
    UNION ALL SELECT 'forum_comments', 'user_id', 'forum_users', list(user_id) FROM forum_comments
    UNION ALL SELECT 'forum_comments', 'post_id', 'forum_posts', list(post_id) FROM forum_comments
    UNION ALL SELECT 'forum_votes', 'user_id', 'forum_users', list(user_id) FROM forum_votes
    UNION ALL SELECT 'forum_votes', 'post_id', 'forum_posts', list(post_id) FROM forum_votes
    UNION ALL SELECT 'forum_votes', 'vote_type_id', 'vote_types', list(vote_type_id)
    FROM forum_votes
    UNION ALL SELECT 'forum_badges', 'user_id', 'forum_users', list(user_id) FROM forum_badges
    UNION ALL SELECT 'forum_links', 'post_id', 'forum_posts', list(post_id) FROM forum_links
    UNION ALL SELECT 'forum_links', 'related_post_id', 'forum_posts', list(related_post_id)
    FROM forum_links
    UNION ALL SELECT 'forum_links', 'link_type_id', 'link_types', list(link_type_id)
    FROM forum_links
),
parents(parent_table, id) AS (
    SELECT 'forum_users', id FROM forum_users
    UNION ALL SELECT 'forum_posts', id FROM forum_posts
    UNION ALL SELECT kind, id FROM forum_lookups
),
children AS (SELECT * EXCLUDE (used), unnest(list_append(used, NULL)) AS id FROM relationships)
SELECT child_table, child_column, parent_table, count(children.id) AS checked_rows,
       count(children.id) FILTER (parents.id IS NULL) AS orphan_rows,
       count(DISTINCT children.id) FILTER (parents.id IS NULL) AS orphan_keys
FROM children LEFT JOIN parents USING (parent_table, id)
GROUP BY ALL
