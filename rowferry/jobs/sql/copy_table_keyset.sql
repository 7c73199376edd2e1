SELECT *,
       ((row_number() OVER (ORDER BY id) - 1) // 100000)::INT AS chunk_no,
       if(chunk_no < (count(*) OVER () + 99999) // 100000 // 2, 1, 2) AS run_no
FROM forum_votes
