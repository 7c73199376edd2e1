WITH weighed AS (SELECT id, 1 + strlen(concat(title, body, tags)) AS bytes FROM forum_posts),
placed AS (
    SELECT *, (1 + 4 * (sum(bytes) OVER (ORDER BY id) - bytes) // sum(bytes) OVER ())::INT
               AS partition_num
    FROM weighed
)
SELECT partition_num, min(id) AS min_id, max(id) AS max_id, count(*) AS row_count,
       sum(bytes)::BIGINT AS weight
FROM placed
GROUP BY partition_num
