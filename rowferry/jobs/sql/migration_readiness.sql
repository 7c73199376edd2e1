WITH
-- include mapped_columns
,
-- include key_entries
, keyed AS (
    SELECT DISTINCT db_name, table_schema, table_name, true AS has_key
    FROM key_entries WHERE is_primary
),
described AS (
    SELECT *, count(*) OVER (PARTITION BY db_name, table_name, lower(column_name)) > 1 AS clashes
    FROM mapped_columns LEFT JOIN keyed USING (db_name, table_schema, table_name)
    WHERE table_schema = 'dbo'
)
SELECT db_name, count(DISTINCT table_name) AS table_count, count(*) AS column_count,
       count(*) FILTER (is_fallback) AS fallback_columns,
       count(DISTINCT table_name) FILTER (has_key IS NULL) AS keyless_tables,
       count(*) FILTER (strlen(column_name) > 63) AS long_names,
       count(*) FILTER (clashes) AS case_clashes,
       fallback_columns + keyless_tables + long_names + case_clashes = 0 AS is_ready
FROM described
GROUP BY db_name
