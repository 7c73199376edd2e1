forum_tables(table_name, column_count) AS (
    VALUES ('forum_users', 14), ('forum_posts', 13), ('forum_comments', 7), ('forum_votes', 6),
           ('forum_badges', 4), ('forum_links', 5),
           ('vote_types', 2), ('post_types', 2), ('link_types', 2)
),
-- Every row of the nine tables with its texts, its timestamps and which other values are null.
forum_values(table_name, id, texts, moments, nulls) AS (
    SELECT 'forum_users', id, [display_name, location, about_me, digest_time, account_guid],
           [created_at],
           [is_moderator IS NULL, credit IS NULL, accept_rate IS NULL, birth_date IS NULL,
            avatar IS NULL]
    FROM forum_users
    UNION ALL
    SELECT 'forum_posts', id, [title, body, tags, review_state], [created_at, modified_at],
           [parent_id IS NULL, user_id IS NULL, is_closed IS NULL, modified_at IS NULL]
    FROM forum_posts
    UNION ALL
    SELECT 'forum_comments', id, [body], [created_at],
           [user_id IS NULL, score IS NULL, is_flagged IS NULL]
    FROM forum_comments
    UNION ALL
    SELECT 'forum_votes', id, [], [created_at], [user_id IS NULL, bounty IS NULL] FROM forum_votes
    UNION ALL
    SELECT 'forum_badges', id, [name], [created_at], [] FROM forum_badges
    UNION ALL
    SELECT 'forum_links', id, [], [created_at], [] FROM forum_links
    UNION ALL
    SELECT kind, id, [name], [], [] FROM forum_lookups
),
forum_rows AS (
    SELECT table_name, id, moments[1] AS created_at,
           len([n FOR n IN nulls IF n]) + len([t FOR t IN texts IF t IS NULL]) AS null_values,
           len([t FOR t IN texts IF t = '']) AS empty_strings,
           len([m FOR m IN moments IF m <> date_trunc('second', m)]) AS fractions,
           list_sum([strlen(t) FOR t IN texts]) AS text_bytes
    FROM forum_values
),
forum_totals AS (
    SELECT table_name, column_count,
           count(id) AS row_count,
           coalesce(sum(null_values), 0)::BIGINT AS null_values,
           coalesce(sum(empty_strings), 0)::BIGINT AS empty_strings,
           count(*) FILTER (forum_rows.empty_strings + fractions > 0) AS altered_rows,
           coalesce(sum(text_bytes), 0)::BIGINT AS text_bytes,
           max(created_at) AS latest_created_at,
           coalesce(max(id), 0) AS max_id,
           greatest(coalesce(max(id), 0), 0) + 1 AS next_id
    FROM forum_tables LEFT JOIN forum_rows USING (table_name)
    GROUP BY table_name, column_count
)
