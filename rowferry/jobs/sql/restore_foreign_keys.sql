WITH kept(parent_table, old_value) AS (
    SELECT 'forum_users', id FROM forum_users
    UNION ALL SELECT kind, id FROM forum_lookups WHERE kind LIKE '%types'
    UNION ALL SELECT 'forum_posts', id FROM forum_posts
    WHERE post_type_id IN (SELECT id FROM forum_lookups WHERE kind = 'post_types')
),
used(table_name, id, column_name, old_value, parent_table, is_required) AS (
    SELECT 'forum_posts', id, 'user_id', user_id, 'forum_users', false FROM forum_posts
    UNION ALL
    SELECT 'forum_posts', id, 'parent_id', parent_id, 'forum_posts', false FROM forum_posts
    UNION ALL
    SELECT 'forum_posts', id, 'post_type_id', post_type_id, 'post_types', true FROM forum_posts
    UNION ALL
    SELECT 'forum_comments', id, 'user_id', user_id, 'forum_users', false FROM forum_comments
    UNION ALL
    SELECT 'forum_comments', id, 'post_id', post_id, 'forum_posts', true FROM forum_comments
    UNION ALL
    SELECT 'forum_votes', id, 'user_id', user_id, 'forum_users', false FROM forum_votes
    UNION ALL
    SELECT 'forum_votes', id, 'post_id', post_id, 'forum_posts', true FROM forum_votes
    UNION ALL
    SELECT 'forum_votes', id, 'vote_type_id', vote_type_id, 'vote_types', true FROM forum_votes
    UNION ALL
    SELECT 'forum_badges', id, 'user_id', user_id, 'forum_users', true FROM forum_badges
    UNION ALL
    SELECT 'forum_links', id, 'post_id', post_id, 'forum_posts', true FROM forum_links
    UNION ALL
    SELECT 'forum_links', id, 'related_post_id', related_post_id, 'forum_posts', true
    FROM forum_links
    UNION ALL
    SELECT 'forum_links', id, 'link_type_id', link_type_id, 'link_types', true FROM forum_links
)
SELECT table_name, id, column_name, old_value,
       if(bool_or(is_required) OVER (PARTITION BY table_name, id), 'quarantined', 'cleared')
           AS action
FROM used ANTI JOIN kept USING (parent_table, old_value)
WHERE old_value IS NOT NULL
