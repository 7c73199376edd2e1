SELECT 'forum_comments' AS table_name, min(id) AS first_id, max(id) AS last_id, count(*) AS copies
FROM forum_comments
GROUP BY post_id, user_id, score, body, is_flagged, created_at HAVING count(*) > 1
UNION ALL
SELECT 'forum_votes', min(id), max(id), count(*) FROM forum_votes
GROUP BY post_id, user_id, vote_type_id, bounty, created_at HAVING count(*) > 1
UNION ALL
SELECT 'forum_badges', min(id), max(id), count(*) FROM forum_badges
GROUP BY user_id, name, created_at HAVING count(*) > 1
UNION ALL
SELECT 'forum_links', min(id), max(id), count(*) FROM forum_links
GROUP BY post_id, related_post_id, link_type_id, created_at HAVING count(*) > 1
