WITH
-- include csv_records
, exported(table_name) AS (VALUES ('forum_votes'), ('forum_posts'), ('forum_comments')),
chunked AS (
    SELECT *,
           ((row_number() OVER (PARTITION BY table_name ORDER BY id) - 1) // 500000)::INT
               AS chunk_no,
           count(*) OVER (PARTITION BY table_name) > 500000 AS is_split
    FROM exported LEFT JOIN csv_records USING (table_name)
)
SELECT table_name, chunk_no,
       table_name || if(is_split, printf('_part%03d', chunk_no), '') || '.csv' AS chunk_name,
       count(id) AS row_count, min(id) AS min_id, max(id) AS max_id,
       coalesce(sum(record_bytes), 0)::BIGINT AS csv_bytes
FROM chunked
GROUP BY ALL
