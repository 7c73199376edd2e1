SELECT id, user_id, post_type_id, parent_id, title, tags, body, score, view_count, is_closed,
       created_at, modified_at
FROM forum_posts
