-- The null values and the bytes of text in each post, as a load stores it.
post_contents AS (
    SELECT id,
           list_sum([
               parent_id IS NULL, user_id IS NULL, is_closed IS NULL, modified_at IS NULL,
               coalesce(title, '') = '', body = '', coalesce(tags, '') = '',
               coalesce(review_state, '') = ''
           ]::INT[]) AS null_values,
           strlen(concat(title, body, tags, review_state)) AS text_bytes
    FROM forum_posts
)
