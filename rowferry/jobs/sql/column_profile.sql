WITH
-- include forum_cells
SELECT table_name, column_name, count(row_id) AS row_count,
       count(row_id) - count(cell) AS null_count,
       count(DISTINCT if(data_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell)) AS distinct_count,
       if(data_type LIKE '%INT%', min(try_cast(cell AS BIGINT)), NULL) AS min_int,
       if(data_type LIKE '%INT%', max(try_cast(cell AS BIGINT)), NULL) AS max_int,
       if(data_type = 'VARCHAR', count(*) FILTER (cell = ''), NULL) AS empty_count,
       if(data_type = 'VARCHAR', max(length(cell)), NULL)::INT AS max_length
FROM forum_cells
GROUP BY table_name, column_name, data_type
