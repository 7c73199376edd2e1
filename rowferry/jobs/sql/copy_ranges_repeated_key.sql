WITH split_keys(table_name, split_key) AS (
    SELECT 'forum_votes', post_id FROM forum_votes
    UNION ALL
    SELECT 'forum_posts', user_id FROM forum_posts
),
tiled AS (
    SELECT *, ntile(32) OVER (PARTITION BY table_name ORDER BY split_key)::INT AS tile
    FROM split_keys
    WHERE split_key IS NOT NULL
    UNION ALL
    SELECT *, 1 FROM split_keys WHERE split_key IS NULL
),
bounds AS (
    SELECT table_name, tile AS partition_num, max(split_key) AS upper_key FROM tiled GROUP BY ALL
),
carried AS (
    SELECT table_name, split_key, min(tile) AS partition_num, count(*) AS copies
    FROM tiled GROUP BY ALL
)
SELECT table_name, partition_num, upper_key,
       coalesce(sum(copies), 0)::BIGINT AS target_rows,
       coalesce(sum(copies) FILTER (split_key IS NULL), 0)::BIGINT AS null_keys
FROM bounds LEFT JOIN carried USING (table_name, partition_num)
GROUP BY ALL
