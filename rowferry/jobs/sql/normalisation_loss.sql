WITH
-- include forum_cells
SELECT table_name, column_name, if(data_type = 'VARCHAR', 'empty_to_null', 'fraction_cut') AS rule,
       count(cell) AS filled_values, count(*) FILTER (changes) AS changed_values,
       min(row_id) FILTER (changes) AS first_changed_id
FROM (
    SELECT *, if(data_type = 'VARCHAR', cell = '', contains(cell, '.')) AS changes FROM forum_cells
)
WHERE data_type IN ('VARCHAR', 'TIMESTAMP')
GROUP BY ALL
