WITH
-- include delivered_records
,
-- include loaded_comments
, winners AS (
    SELECT * FROM sound_records
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, record_no DESC) = 1
)
SELECT * EXCLUDE (file_id, record_no),
       if(id IN (SELECT id FROM forum_comments), 'updated', 'inserted') AS action, file_id
FROM winners
UNION ALL
SELECT *, 'kept', NULL FROM loaded_comments ANTI JOIN winners USING (id)
