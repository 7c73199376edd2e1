WITH
-- include loaded_posts
SELECT *, NULL::TEXT AS review_state, false AS is_appended FROM replica_posts
UNION ALL BY NAME
SELECT *, true AS is_appended FROM loaded_posts WHERE id > ALL (SELECT id FROM replica_posts)
