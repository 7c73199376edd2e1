loaded_comments AS (
    SELECT * REPLACE (nullif(body, '') AS body, date_trunc('second', created_at) AS created_at)
    FROM forum_comments
)
