SELECT * FROM forum_comments QUALIFY ntile(4) OVER (ORDER BY id) = 2
