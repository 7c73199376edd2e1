WITH RECURSIVE
-- include table_paths
SELECT db_name, ancestor AS table_name, descendant AS emptied_table, min(steps) AS distance
FROM paths
WHERE ancestor <> descendant
GROUP BY ALL
