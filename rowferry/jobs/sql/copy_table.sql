WITH
-- include loaded_comments
SELECT * FROM loaded_comments
