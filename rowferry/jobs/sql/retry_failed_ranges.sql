SELECT partition_num, min(id) AS min_id, max(id) AS max_id, count(*) AS target_rows,
       count(DISTINCT id) AS distinct_ids, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
       if(partition_num = 3, 2, 1) AS attempts
FROM (SELECT id, body, ntile(4) OVER (ORDER BY id)::INT AS partition_num FROM forum_posts)
GROUP BY partition_num
