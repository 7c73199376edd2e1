WITH
-- include current_users
SELECT * FROM current_users
