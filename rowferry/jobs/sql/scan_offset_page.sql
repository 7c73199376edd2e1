SELECT *, row_number() OVER (ORDER BY id) - 1 AS row_offset
FROM forum_votes
QUALIFY row_offset - count(*) OVER () // 2 BETWEEN 0 AND 499999
