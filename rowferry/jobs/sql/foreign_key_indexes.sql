WITH
-- include key_entries
, named AS (FROM key_entries WHERE table_schema = 'dbo' AND column_name IS NOT NULL),
foreign_keys AS (
    SELECT db_name, table_name,
           list(quoted_column ORDER BY ordinal_position NULLS LAST, column_name) AS indexed
    FROM named
    WHERE ref_table IS NOT NULL
    GROUP BY db_name, table_name, constraint_name, ref_table
),
key_lists AS (
    SELECT db_name, table_name,
           list(quoted_column ORDER BY ordinal_position NULLS LAST, column_name) AS key_list
    FROM named
    WHERE is_primary
    GROUP BY ALL
)
SELECT DISTINCT db_name, table_name,
       'CREATE INDEX ON "' || replace(table_name, '"', '""') || '" ('
           || array_to_string(indexed, ', ') || ')' AS statement
FROM foreign_keys LEFT JOIN key_lists USING (db_name, table_name)
WHERE key_list[:len(indexed)] IS DISTINCT FROM indexed
