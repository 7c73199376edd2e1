WITH
-- include csv_records
SELECT id, record, record_bytes FROM csv_records WHERE table_name = 'forum_posts'
