WITH
-- include loaded_posts
SELECT * FROM loaded_posts
