SELECT db_name, table_name,
       bool_or(side = 'source' AND table_schema = 'dbo') AS in_source,
       bool_or(side = 'target' AND table_schema = 'public') AS in_target,
       CASE WHEN in_target THEN 'truncate' WHEN in_source THEN 'create' ELSE 'skip' END AS action
FROM catalog_tables
GROUP BY db_name, table_name
