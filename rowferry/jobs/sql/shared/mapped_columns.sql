mapped_columns AS (
    SELECT *,
           CASE
               WHEN lower(data_type) IN ('varchar', 'nvarchar', 'char', 'nchar')
                   THEN coalesce('VARCHAR(' || nullif(character_maximum_length, -1) || ')', 'TEXT')
               WHEN lower(data_type) IN ('decimal', 'numeric')
                   THEN coalesce(
                       'NUMERIC(' || numeric_precision || ',' || coalesce(numeric_scale, 0) || ')',
                       'NUMERIC'
                   )
               WHEN lower(data_type)
                   IN ('integer', 'bigint', 'smallint', 'real', 'date', 'time', 'xml')
                   THEN upper(data_type)
               WHEN lower(data_type) = 'int' THEN 'INTEGER'
               WHEN lower(data_type) = 'tinyint' THEN 'SMALLINT'
               WHEN lower(data_type) = 'bit' THEN 'BOOLEAN'
               WHEN lower(data_type) = 'float' THEN 'DOUBLE PRECISION'
               WHEN lower(data_type) IN ('datetime', 'datetime2', 'smalldatetime') THEN 'TIMESTAMP'
               WHEN lower(data_type) IN ('varbinary', 'binary') THEN 'BYTEA'
               WHEN lower(data_type) IN ('text', 'ntext') THEN 'TEXT'
               WHEN lower(data_type) = 'uniqueidentifier' THEN 'UUID'
           END AS known_type,
           coalesce(known_type, 'TEXT') AS target_type,
           known_type IS NULL AS is_fallback,
           is_nullable = 'NO' AS source_not_null,
           source_not_null AND target_type <> 'TEXT' AND target_type NOT LIKE 'VARCHAR%'
               AS target_not_null
    FROM catalog_columns
    WHERE side = 'source'
)
