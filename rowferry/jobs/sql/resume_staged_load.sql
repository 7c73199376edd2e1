WITH
-- include delivered_records
SELECT file_id, export_id, file_name,
       CASE
           WHEN file_id < max(file_id) OVER (PARTITION BY export_id, file_name) THEN 'replaced'
           WHEN file_id IN (SELECT file_id FROM sound_files) THEN 'loaded'
           ELSE 'rejected'
       END AS status,
       if(file_id = max(file_id) OVER (PARTITION BY export_id, file_name), coalesce(records, 0), 0)
           AS loaded_rows
FROM staged_files
LEFT JOIN (SELECT file_id, count(*) AS records FROM sound_records GROUP BY file_id) USING (file_id)
