recent AS (
    SELECT id FROM forum_posts
    WHERE greatest(created_at, modified_at) >= ALL (
        SELECT greatest(created_at, modified_at) FROM replica_posts
    )
)
