WITH
-- include forum_cells
, judged AS (
    SELECT table_name, column_name, row_id,
           if(is_nullable = 'NO', cell IS NULL OR (c.data_type = 'VARCHAR' AND cell = ''), NULL)
               AS not_null,
           if(c.data_type = 'VARCHAR' AND character_maximum_length > 0,
              coalesce(length(cell) > character_maximum_length, false), NULL) AS max_length,
           CASE lower(t.data_type) WHEN 'smallint' THEN 32768 WHEN 'integer' THEN 2147483648 END
               AS bound,
           if(c.data_type LIKE '%INT%' AND bound IS NOT NULL,
              coalesce(try_cast(cell AS BIGINT) NOT BETWEEN -bound AND bound - 1, false), NULL)
               AS int_range
    FROM forum_cells AS c JOIN catalog_columns AS t USING (table_name, column_name)
    WHERE db_name = 'forum' AND side = 'target' AND table_schema = 'public'
)
SELECT table_name, column_name, rule, count(row_id) FILTER (is_refused) AS violations,
       min(row_id) FILTER (is_refused) AS first_id
FROM judged UNPIVOT (is_refused FOR rule IN (not_null, max_length, int_range))
GROUP BY ALL
