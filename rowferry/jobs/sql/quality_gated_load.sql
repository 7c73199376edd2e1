WITH rules(table_name, rule) AS (
    VALUES ('forum_posts', 'body_filled'), ('forum_posts', 'state_known'),
           ('forum_posts', 'edit_order'), ('forum_comments', 'body_filled'),
           ('forum_comments', 'after_post'), ('forum_votes', 'bounty_positive'),
           ('forum_votes', 'after_post')
),
outcomes(table_name, rule, id, holds) AS (
    SELECT 'forum_posts', 'body_filled', id, trim(body, e' \t\r\n') <> '' FROM forum_posts
    UNION ALL
    SELECT 'forum_posts', 'state_known', id, review_state IN ('approved', 'open', 'held')
    FROM forum_posts
    UNION ALL
    SELECT 'forum_posts', 'edit_order', id, modified_at >= created_at FROM forum_posts
    UNION ALL
    SELECT 'forum_comments', 'body_filled', id, trim(body, e' \t\r\n') <> '' FROM forum_comments
    UNION ALL
    SELECT 'forum_comments', 'after_post', c.id, c.created_at::DATE >= p.created_at::DATE
    FROM forum_comments AS c LEFT JOIN forum_posts AS p ON p.id = c.post_id
    UNION ALL
    SELECT 'forum_votes', 'bounty_positive', id, bounty > 0 FROM forum_votes
    UNION ALL
    SELECT 'forum_votes', 'after_post', v.id, v.created_at::DATE >= p.created_at::DATE
    FROM forum_votes AS v LEFT JOIN forum_posts AS p ON p.id = v.post_id
),
counted AS (
    SELECT table_name, rule, count(holds) AS checked_rows,
           count(*) FILTER (NOT holds) AS failed_rows, min(id) FILTER (NOT holds) AS first_id,
           100 * failed_rows <= 2 * checked_rows AS passed, count(id) AS table_rows
    FROM rules LEFT JOIN outcomes USING (table_name, rule)
    GROUP BY table_name, rule
)
SELECT * EXCLUDE (table_rows),
       if(bool_and(passed) OVER (PARTITION BY table_name), table_rows, NULL) AS target_rows
FROM counted
