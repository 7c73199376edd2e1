-- Every value of the six large tables as text, with the type of its column.
-- A column of an empty table has one row without a row_id.
forum_cells AS (
    SELECT table_name, column_name, data_type, row_id, cell
    FROM (
        FROM (SELECT 'forum_users' AS table_name, id AS row_id, COLUMNS(*)::TEXT FROM forum_users)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
        UNION ALL
        FROM (SELECT 'forum_posts' AS table_name, id AS row_id, COLUMNS(*)::TEXT FROM forum_posts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
        UNION ALL
        FROM (
            SELECT 'forum_comments' AS table_name, id AS row_id, COLUMNS(*)::TEXT
            FROM forum_comments
        )
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
        UNION ALL
        FROM (SELECT 'forum_votes' AS table_name, id AS row_id, COLUMNS(*)::TEXT FROM forum_votes)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
        UNION ALL
        FROM (SELECT 'forum_badges' AS table_name, id AS row_id, COLUMNS(*)::TEXT FROM forum_badges)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
        UNION ALL
        FROM (SELECT 'forum_links' AS table_name, id AS row_id, COLUMNS(*)::TEXT FROM forum_links)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
    ) AS cells
    RIGHT JOIN information_schema.columns USING (table_name, column_name)
    WHERE table_name LIKE 'forum%' AND table_name <> 'forum_lookups'
)
