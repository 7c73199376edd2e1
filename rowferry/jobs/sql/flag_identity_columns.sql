SELECT db_name, side, table_schema, table_name, column_name,
       CASE WHEN is_identity = 1 THEN 'identity'
           WHEN column_default LIKE 'nextval%' THEN 'sequence' END
           AS identity_kind,
       identity_kind IS NOT NULL AS is_generated
FROM catalog_columns
