WITH
-- include current_users
SELECT * EXCLUDE (is_deleted) FROM current_users WHERE NOT is_deleted
