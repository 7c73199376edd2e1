WITH RECURSIVE
-- include table_paths
, on_cycles AS (
    SELECT DISTINCT db_name, ancestor, true AS on_cycle FROM paths WHERE ancestor = descendant
),
ancestry AS (
    SELECT db_name, descendant AS table_name, count(*) FILTER (steps = 1) AS parents,
           max(steps) AS longest, bool_or(on_cycle) AS blocked
    FROM paths LEFT JOIN on_cycles USING (db_name, ancestor)
    GROUP BY ALL
)
SELECT db_name, table_name, coalesce(parents, 0)::INT AS parent_count,
       if(blocked, NULL, coalesce(longest, 0) + 1) AS load_level,
       coalesce(blocked, false) AS is_blocked
FROM source_tables LEFT JOIN ancestry USING (db_name, table_name)
