WITH
-- include mapped_columns
SELECT db_name, table_schema, table_name, column_name, source_not_null, target_not_null,
       source_not_null AND NOT target_not_null AS is_relaxed
FROM mapped_columns
