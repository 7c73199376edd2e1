SELECT *, count(*) OVER (PARTITION BY id) AS copies
FROM replica_posts
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY modified_at DESC NULLS LAST, user_id DESC NULLS LAST, post_type_id DESC,
             parent_id DESC NULLS LAST, title DESC NULLS LAST, tags DESC NULLS LAST,
             body DESC NULLS LAST, score DESC, view_count DESC, is_closed DESC NULLS LAST,
             created_at DESC
) = 1
