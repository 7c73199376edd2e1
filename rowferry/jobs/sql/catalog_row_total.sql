WITH
-- include table_sizes
SELECT db_name, count(*) AS table_count, count(size) AS sized_tables,
       coalesce(sum(size), 0)::BIGINT AS total_rows,
       first(table_name ORDER BY size DESC, table_name) FILTER (size IS NOT NULL) AS largest_table
FROM source_sizes
GROUP BY db_name
