WITH
-- include loaded_posts
, stored AS (SELECT id, count(*) AS copies FROM replica_posts GROUP BY id),
intact AS (FROM wanted_replica INTERSECT FROM replica_posts)
SELECT wanted_replica.*,
       CASE
           WHEN copies IS NULL THEN 'inserted'
           WHEN copies = 1 AND id IN (SELECT id FROM intact) THEN 'kept'
           ELSE 'replaced'
       END AS action
FROM wanted_replica LEFT JOIN stored USING (id)
