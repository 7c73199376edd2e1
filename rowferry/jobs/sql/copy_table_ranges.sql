WITH
-- include loaded_posts
SELECT *, ntile(4) OVER (ORDER BY id)::INT AS partition_num FROM loaded_posts
