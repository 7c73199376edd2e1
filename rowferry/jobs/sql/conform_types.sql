WITH
-- include delivered_records
, layout(place, column_name, data_type) AS (
    VALUES (1, 'id', 'bigint'), (2, 'post_id', 'bigint'), (3, 'user_id', 'bigint'),
           (4, 'score', 'int'), (5, 'body', 'string'), (6, 'is_flagged', 'boolean'),
           (7, 'created_at', 'timestamp_ntz')
),
cells AS (
    SELECT generate_subscripts(fields, 1) AS place, unnest(fields) IS NULL AS is_null,
           unnest([id IS NULL, post_id IS NULL, user_id IS NULL, score IS NULL, body IS NULL,
                   is_flagged IS NULL, created_at IS NULL]) AS has_no_value
    FROM typed_records
    WHERE well_quoted AND len(fields) = 7
)
SELECT column_name, data_type,
       count(*) FILTER (is_null) AS null_fields,
       count(*) FILTER (NOT has_no_value) AS parsed_fields,
       count(*) FILTER (has_no_value AND NOT is_null) AS refused_fields,
       (SELECT count(*) FROM typed_records WHERE (well_quoted AND len(fields) = 7) IS NOT TRUE)
           AS unreadable_records
FROM layout LEFT JOIN cells USING (place)
GROUP BY column_name, data_type
