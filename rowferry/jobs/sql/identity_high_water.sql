WITH
-- include forum_rows
SELECT table_name, max_id, max_id > 0 AS counter_set, next_id FROM forum_totals
