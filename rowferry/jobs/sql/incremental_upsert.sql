WITH
-- include loaded_posts
,
-- include recent_posts
SELECT *, if(id IN (SELECT id FROM replica_posts), 'updated', 'inserted') AS action
FROM wanted_replica SEMI JOIN recent USING (id)
UNION ALL
SELECT *, 'kept' FROM replica_posts ANTI JOIN recent USING (id)
