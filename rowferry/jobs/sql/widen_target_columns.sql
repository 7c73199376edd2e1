WITH
-- include forum_cells
, judged AS (
    SELECT table_name, column_name, t.data_type, character_maximum_length, is_nullable,
           if(c.data_type = 'VARCHAR', length(cell), NULL) AS code_points,
           if(c.data_type LIKE '%INT%', try_cast(cell AS BIGINT), NULL) AS number,
           is_nullable = 'NO' AND (cell IS NULL OR code_points = 0) AS is_missing,
           character_maximum_length > 0 AND code_points > character_maximum_length AS is_long,
           CASE lower(t.data_type)
               WHEN 'smallint' THEN number NOT BETWEEN -32768 AND 32767
               WHEN 'integer' THEN number NOT BETWEEN -2147483648 AND 2147483647
           END AS overflows
    FROM forum_cells AS c JOIN catalog_columns AS t USING (table_name, column_name)
    WHERE db_name = 'forum' AND side = 'target' AND table_schema = 'public' AND row_id IS NOT NULL
)
SELECT table_name, column_name,
       count(*) FILTER (is_missing OR is_long OR overflows) AS refused_rows,
       CASE
           WHEN bool_or(overflows) IS NOT TRUE THEN data_type
           WHEN min(number) >= -2147483648 AND max(number) <= 2147483647 THEN 'integer'
           ELSE 'bigint'
       END AS new_type,
       if(bool_or(is_long), max(code_points), character_maximum_length)::INT AS new_length,
       if(bool_or(is_missing), 'YES', is_nullable) AS new_nullable
FROM judged
GROUP BY table_name, column_name, data_type, character_maximum_length, is_nullable
HAVING refused_rows > 0
