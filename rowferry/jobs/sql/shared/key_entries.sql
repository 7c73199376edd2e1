key_entries AS (
    SELECT *,
           '"' || replace(column_name, '"', '""') || '"' AS quoted_column,
           constraint_type = 'PRIMARY KEY'
               OR (constraint_type IS NULL AND constraint_name LIKE 'PK_%') AS is_primary
    FROM (
        SELECT db_name, table_schema, table_name, unnest(key_usage, max_depth := 2)
        FROM catalog_tables
        WHERE side = 'source'
    )
),
primary_keys AS (
    SELECT db_name, table_schema, table_name, count(*)::INT AS key_size,
           string_agg(quoted_column, ', ' ORDER BY ordinal_position NULLS LAST, column_name)
               AS key_columns
    FROM key_entries
    WHERE is_primary AND column_name IS NOT NULL
    GROUP BY ALL
)
