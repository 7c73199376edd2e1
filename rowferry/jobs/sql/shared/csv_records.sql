csv_fields(table_name, id, fields) AS (
    SELECT 'forum_posts', id,
           [id::TEXT, post_type_id::TEXT, parent_id::TEXT, user_id::TEXT, title, body, tags,
            score::TEXT, view_count::TEXT, left(is_closed::TEXT, 1), left(created_at::TEXT, 19),
            left(modified_at::TEXT, 19), review_state]
    FROM forum_posts
    UNION ALL
    SELECT 'forum_comments', id,
           [id::TEXT, post_id::TEXT, user_id::TEXT, score::TEXT, body, left(is_flagged::TEXT, 1),
            left(created_at::TEXT, 19)]
    FROM forum_comments
    UNION ALL
    SELECT 'forum_votes', id,
           [id::TEXT, post_id::TEXT, user_id::TEXT, vote_type_id::TEXT, bounty::TEXT,
            left(created_at::TEXT, 19)]
    FROM forum_votes
    UNION ALL
    SELECT 'forum_badges', id, [id::TEXT, user_id::TEXT, name, left(created_at::TEXT, 19)]
    FROM forum_badges
    UNION ALL
    SELECT 'forum_links', id,
           [id::TEXT, post_id::TEXT, related_post_id::TEXT, link_type_id::TEXT,
            left(created_at::TEXT, 19)]
    FROM forum_links
),
csv_records AS (
    SELECT table_name, id,
           array_to_string(
               [if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"',
                   coalesce(f, ''))
                FOR f IN fields],
               ','
           ) AS record,
           strlen(record) + 2 AS record_bytes
    FROM csv_fields
)
