SELECT * REPLACE (nullif(title, '') AS title, nullif(body, '') AS body, nullif(tags, '') AS tags,
                  nullif(review_state, '') AS review_state)
FROM forum_posts
