table_sizes AS (
    SELECT db_name, side, table_schema, table_name,
           list_sum([p.row_count FOR p IN partition_stats IF p.index_id IN (0, 1)])::BIGINT AS size
    FROM catalog_tables
),
source_sizes AS (FROM table_sizes WHERE side = 'source' AND table_schema = 'dbo')
