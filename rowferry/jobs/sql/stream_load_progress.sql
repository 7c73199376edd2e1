WITH plan AS (
    SELECT partition_num, max(id) AS max_id, count(*) AS expected_rows,
           count(*) FILTER (id IN (SELECT id FROM replica_posts)) AS loaded_ids
    FROM (SELECT id, ntile(4) OVER (ORDER BY id)::INT AS partition_num FROM forum_posts)
    GROUP BY partition_num
),
arrived AS (
    SELECT coalesce(
               (SELECT min(partition_num) FROM plan WHERE max_id >= replica_posts.id),
               (SELECT max(partition_num) FROM plan)
           ) AS partition_num
    FROM replica_posts
)
SELECT partition_num, expected_rows,
       (SELECT count(*) FROM arrived WHERE arrived.partition_num = plan.partition_num)
           AS arrived_rows,
       loaded_ids, 100 * loaded_ids::DOUBLE / expected_rows AS percent_loaded
FROM plan
