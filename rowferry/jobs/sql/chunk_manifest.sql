WITH
-- include table_sizes
, chunks AS (
    SELECT db_name, table_name, greatest(coalesce(size, 0), 0) AS total,
           unnest(range(0, greatest(coalesce(size, 1), 1), 500000)) AS row_offset
    FROM source_sizes
)
SELECT db_name, table_name, (row_offset // 500000)::INT AS chunk_no, row_offset,
       least(500000, total - row_offset) AS row_count,
       table_name || if(total > 500000, printf('_part%03d', chunk_no), '') || '.csv' AS file_name
FROM chunks
