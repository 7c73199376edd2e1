WITH repeated AS (SELECT id FROM replica_posts GROUP BY id HAVING count(*) > 1),
outcomes(on_violation, outcome) AS (
    SELECT 'fail', if(count(*) > 0, 'refused', 'loaded') FROM repeated
    UNION ALL
    SELECT 'warn', if(count(*) > 0, 'loaded_without_key', 'loaded') FROM repeated
),
contents(is_refused, target_rows, target_ids) AS (
    SELECT true, count(*), count(DISTINCT id) FROM forum_posts
    UNION ALL
    SELECT false, count(*), count(DISTINCT id) FROM replica_posts
)
SELECT on_violation, outcome, (SELECT count(*) FROM repeated) AS duplicate_keys, target_rows,
       target_ids
FROM outcomes JOIN contents ON is_refused = (outcome = 'refused')
