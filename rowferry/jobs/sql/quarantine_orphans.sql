SELECT * FROM (
    SELECT *,
           post_id NOT IN (SELECT id FROM forum_posts) AS missing_post,
           user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM forum_users) AS missing_user,
           vote_type_id NOT IN (SELECT id FROM forum_lookups WHERE kind = 'vote_types')
               AS missing_type
    FROM forum_votes
)
WHERE missing_post OR missing_user OR missing_type
