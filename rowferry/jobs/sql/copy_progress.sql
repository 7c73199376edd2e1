SELECT ((place - 1) // 100000)::INT AS chunk_no, 1 AS run_no, count(*) AS row_count,
       max(id) AS last_key, max(place) AS rows_copied,
       100 * max(place)::DOUBLE / max(total) AS percent_done
FROM (
    SELECT id, row_number() OVER (ORDER BY id) AS place, count(*) OVER () AS total FROM forum_votes
)
GROUP BY chunk_no
