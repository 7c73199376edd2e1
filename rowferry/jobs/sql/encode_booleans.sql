SELECT * REPLACE (left(is_flagged::TEXT, 1) AS is_flagged) FROM forum_comments
