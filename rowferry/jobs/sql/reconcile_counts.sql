WITH
-- include table_sizes
, target_sizes AS (FROM table_sizes WHERE side = 'target' AND table_schema = 'public')
SELECT db_name, table_name, s.size AS source_rows, t.size AS target_rows,
       t.size - s.size AS difference,
       100 * t.size::DOUBLE / nullif(s.size, 0) AS percent_loaded,
       CASE
           WHEN t.side IS NULL THEN 'missing'
           WHEN s.side IS NULL THEN 'extra'
           WHEN s.size IS NULL OR t.size IS NULL THEN 'unknown'
           WHEN s.size = t.size THEN 'match'
           WHEN s.size > t.size THEN 'short'
           ELSE 'over'
       END AS status
FROM source_sizes AS s FULL JOIN target_sizes AS t USING (db_name, table_name)
