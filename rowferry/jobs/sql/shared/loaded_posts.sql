loaded_posts AS (
    SELECT id, post_type_id, parent_id, user_id,
           nullif(title, '') AS title, nullif(body, '') AS body, nullif(tags, '') AS tags,
           score, view_count, is_closed,
           date_trunc('second', created_at) AS created_at,
           date_trunc('second', modified_at) AS modified_at,
           nullif(review_state, '') AS review_state
    FROM forum_posts
),
wanted_replica AS (
    SELECT id, user_id, post_type_id, parent_id, title, tags, body, score, view_count, is_closed,
           created_at, modified_at
    FROM loaded_posts
)
