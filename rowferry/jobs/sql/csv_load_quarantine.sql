WITH
-- include delivered_records
SELECT file_id, record_no, record, reason FROM delivered_records WHERE reason IS NOT NULL
