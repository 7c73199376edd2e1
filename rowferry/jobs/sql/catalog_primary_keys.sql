WITH
-- include key_entries
SELECT db_name, table_schema, table_name, coalesce(key_size, 0) AS key_size, key_columns
FROM catalog_tables LEFT JOIN primary_keys USING (db_name, table_schema, table_name)
WHERE side = 'source'
