WITH
-- include delivered_records
SELECT * FROM sound_records
