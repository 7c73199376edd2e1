WITH
-- include key_entries
, changes(db_name, table_schema, table_name, change, phase) AS (
    SELECT db_name, table_schema, table_name, 'ADD PRIMARY KEY (' || key_columns || ')', 1
    FROM primary_keys
    UNION ALL
    SELECT db_name, table_schema, table_name,
           'ALTER COLUMN "' || replace(column_name, '"', '""')
               || '" ADD GENERATED ALWAYS AS IDENTITY', 2
    FROM catalog_columns
    WHERE side = 'source' AND is_identity = 1
    UNION ALL
    SELECT db_name, table_schema, table_name,
           'ADD FOREIGN KEY ('
               || string_agg(quoted_column, ', ' ORDER BY ordinal_position NULLS LAST, column_name)
               || ') REFERENCES "' || replace(ref_table, '"', '""') || '"', 3
    FROM key_entries
    WHERE column_name IS NOT NULL AND ref_table IS NOT NULL
    GROUP BY db_name, table_schema, table_name, constraint_name, ref_table
)
SELECT DISTINCT db_name, table_name,
       'ALTER TABLE "' || replace(table_name, '"', '""') || '" ' || change AS statement, phase
FROM changes
WHERE table_schema = 'dbo'
