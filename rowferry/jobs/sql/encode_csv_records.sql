WITH
-- include csv_records
SELECT id, record FROM csv_records WHERE table_name = 'forum_comments'
