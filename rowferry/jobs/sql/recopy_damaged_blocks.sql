WITH
-- include loaded_posts
SELECT * FROM wanted_replica
