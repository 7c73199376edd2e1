WITH
-- include mapped_columns
SELECT db_name, table_schema, table_name, column_name, target_type, is_fallback FROM mapped_columns
