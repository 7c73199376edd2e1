WITH
-- include csv_records
SELECT table_name, if(table_name = 'forum_posts', tile, 1)::INT AS partition_num,
       count(*) AS row_count,
       sum(record_bytes)::BIGINT AS csv_bytes, max(record_bytes) AS max_record_bytes
FROM (SELECT *, ntile(4) OVER (PARTITION BY table_name ORDER BY id) AS tile FROM csv_records)
GROUP BY ALL
