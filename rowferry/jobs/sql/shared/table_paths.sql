source_tables AS (FROM catalog_tables WHERE side = 'source' AND table_schema = 'dbo'),
links AS (
    SELECT DISTINCT child.db_name, child.table_name AS child, parent.table_name AS parent
    FROM (
        SELECT db_name, table_name, unnest(key_usage).ref_table AS ref FROM source_tables
    ) AS child
    JOIN source_tables AS parent ON parent.db_name = child.db_name AND parent.table_name = child.ref
    WHERE child.table_name <> child.ref
),
-- No shortest path, and no path without a cycle, has more steps than its database has links.
paths(db_name, ancestor, descendant, steps, most) AS (
    SELECT db_name, parent, child, 1, count(*) OVER (PARTITION BY db_name) FROM links
    UNION
    SELECT paths.db_name, ancestor, child, steps + 1, most
    FROM paths JOIN links ON links.db_name = paths.db_name AND parent = descendant
    WHERE steps < most
)
