SELECT * REPLACE (date_trunc('second', created_at) AS created_at,
                  date_trunc('second', modified_at) AS modified_at)
FROM forum_posts
