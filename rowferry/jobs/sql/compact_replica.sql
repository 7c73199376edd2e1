WITH
-- include loaded_posts
, edited AS (FROM wanted_replica WHERE modified_at IS NOT NULL)
SELECT * FROM edited
UNION ALL
SELECT * FROM replica_posts SEMI JOIN forum_posts USING (id) ANTI JOIN edited USING (id)
