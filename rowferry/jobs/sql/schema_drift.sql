WITH
-- include mapped_columns
,
-- include column_drift
SELECT db_name, table_name, column_name, drift FROM column_drift WHERE drift IS NOT NULL
