SELECT * FROM forum_badges
