WITH
-- include mapped_columns
,
-- include column_drift
SELECT db_name, table_name, column_name, drift,
       'ALTER TABLE "' || replace(table_name, '"', '""') || '" ' || CASE drift
           WHEN 'added' THEN 'ADD COLUMN ' || quoted || ' ' || target_type
           WHEN 'type' THEN 'ALTER COLUMN ' || quoted || ' TYPE ' || target_type
                            || ' USING ' || quoted || '::' || target_type
           WHEN 'size' THEN 'ALTER COLUMN ' || quoted || ' TYPE ' || target_type
           ELSE 'ALTER COLUMN ' || quoted || ' DROP NOT NULL'
       END || if(drift IN ('type', 'size') AND is_stricter,
                 ', ALTER COLUMN ' || quoted || ' DROP NOT NULL', '') AS statement
FROM (SELECT *, '"' || replace(column_name, '"', '""') || '"' AS quoted FROM column_drift)
WHERE drift IS NOT NULL
