SELECT db_name, side, table_schema, table_name, count(*)::INT AS column_count,
       string_agg(
           if(side = 'source',
              '[' || replace(column_name, ']', ']]') || ']',
              '"' || replace(column_name, '"', '""') || '"'),
           ', ' ORDER BY ordinal_position, column_name
       ) AS column_list,
       string_agg(
           data_type || coalesce('(' || character_maximum_length || ')', ''),
           ', ' ORDER BY ordinal_position, column_name
       ) AS type_list
FROM catalog_columns
GROUP BY ALL
