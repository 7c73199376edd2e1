WITH
-- include loaded_posts
, pairs AS (
    SELECT id, s.id IS NOT NULL AS in_source, r.id IS NOT NULL AS in_replica,
           [if(s.body IS DISTINCT FROM nullif(r.body, ''), 'body', NULL),
            if(s.created_at IS DISTINCT FROM date_trunc('second', r.created_at), 'created_at',
                NULL),
            if(s.is_closed IS DISTINCT FROM r.is_closed, 'is_closed', NULL),
            if(s.modified_at IS DISTINCT FROM date_trunc('second', r.modified_at), 'modified_at',
                NULL),
            if(s.parent_id IS DISTINCT FROM r.parent_id, 'parent_id', NULL),
            if(s.post_type_id IS DISTINCT FROM r.post_type_id, 'post_type_id', NULL),
            if(s.score IS DISTINCT FROM r.score, 'score', NULL),
            if(s.tags IS DISTINCT FROM nullif(r.tags, ''), 'tags', NULL),
            if(s.title IS DISTINCT FROM nullif(r.title, ''), 'title', NULL),
            if(s.user_id IS DISTINCT FROM r.user_id, 'user_id', NULL),
            if(s.view_count IS DISTINCT FROM r.view_count, 'view_count', NULL)] AS differing
    FROM wanted_replica AS s FULL JOIN replica_posts AS r USING (id)
),
ids AS (
    SELECT id, bool_or(in_source) AS in_source, count(*) FILTER (in_replica) AS replica_rows,
           list_sort(list_distinct(flatten(list(differing)))) AS differing
    FROM pairs
    GROUP BY id
)
SELECT id,
       CASE
           WHEN replica_rows = 0 THEN 'missing'
           WHEN NOT in_source THEN 'extra'
           WHEN len(differing) > 0 THEN 'changed'
           WHEN replica_rows > 1 THEN 'repeated'
       END AS status,
       replica_rows,
       if(status = 'changed', array_to_string(differing, ','), NULL) AS changed_columns
FROM ids
WHERE status IS NOT NULL
