WITH
-- include delivered_records
SELECT * FROM sound_records
WHERE file_id IN (SELECT max(file_id) FROM sound_files GROUP BY export_id, file_name)
