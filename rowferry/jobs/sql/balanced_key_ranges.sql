WITH
-- include forum_rows
SELECT table_name, partition_num, min(id) AS min_id, max(id) AS max_id, count(*) AS row_count
FROM (
    SELECT table_name, id, ntile(4) OVER (PARTITION BY table_name ORDER BY id)::INT AS partition_num
    FROM forum_values
    WHERE table_name LIKE 'forum%'
)
GROUP BY ALL
