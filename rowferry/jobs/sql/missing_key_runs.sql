WITH marked AS (SELECT id, id IN (SELECT id FROM replica_posts) AS is_present FROM forum_posts)
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS missing_rows,
       max(id) = (SELECT max(id) FROM forum_posts) AS is_tail
FROM (SELECT *, sum(is_present::INT) OVER (ORDER BY id) AS run FROM marked)
WHERE NOT is_present
GROUP BY run
