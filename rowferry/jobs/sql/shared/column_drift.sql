source_columns AS (
    SELECT *,
           CASE split_part(target_type, '(', 1)
               WHEN 'VARCHAR' THEN 'character varying'
               WHEN 'TIMESTAMP' THEN 'timestamp without time zone'
               WHEN 'TIME' THEN 'time without time zone'
               ELSE lower(split_part(target_type, '(', 1))
           END AS expected_type
    FROM mapped_columns
    WHERE table_schema = 'dbo'
),
target_columns AS (FROM catalog_columns WHERE side = 'target' AND table_schema = 'public'),
shared_tables AS (
    SELECT db_name, table_name FROM source_columns
    INTERSECT
    SELECT db_name, table_name FROM target_columns
),
column_pairs AS (
    SELECT db_name, table_name, column_name, s.target_type,
           t.is_nullable = 'NO' AND s.is_nullable <> 'NO' AS is_stricter,
           CASE
               WHEN t.data_type IS NULL THEN 'added'
               WHEN s.data_type IS NULL THEN 'dropped'
               WHEN lower(t.data_type) <> expected_type THEN 'type'
               WHEN expected_type = 'character varying'
                    AND s.character_maximum_length IS DISTINCT FROM t.character_maximum_length
                   THEN 'size'
               WHEN expected_type = 'numeric'
                    AND (s.numeric_precision IS DISTINCT FROM t.numeric_precision
                         OR coalesce(s.numeric_scale, 0) <> coalesce(t.numeric_scale, 0))
                   THEN 'size'
               WHEN is_stricter THEN 'stricter'
           END AS drift
    FROM source_columns AS s FULL JOIN target_columns AS t USING (db_name, table_name, column_name)
),
column_drift AS (FROM column_pairs SEMI JOIN shared_tables USING (db_name, table_name))
