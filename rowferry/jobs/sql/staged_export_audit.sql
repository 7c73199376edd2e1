WITH
-- include delivered_records
, deliveries AS (
    SELECT file_id, export_id, count(record_no) AS records,
           coalesce(try_cast(regexp_extract(file_name, '_part([0-9]{3,6})\.csv$', 1) AS INT), 0)
               AS chunk
    FROM staged_files LEFT JOIN raw_records USING (file_id)
    GROUP BY ALL
),
counting AS (
    SELECT *, count(*) OVER (PARTITION BY export_id) AS delivered
    FROM deliveries
    QUALIFY file_id = max(file_id) OVER (PARTITION BY export_id, chunk)
),
judged AS (
    SELECT *, chunk < max(chunk) OVER export AND records < max(records) OVER export AS is_short
    FROM counting
    WINDOW export AS (PARTITION BY export_id)
)
SELECT export_id, max(delivered) AS deliveries, count(*) AS chunks,
       max(chunk) + 1 - count(*) AS missing_chunks, sum(records)::BIGINT AS records,
       count(*) FILTER (is_short) AS short_chunks,
       missing_chunks = 0 AND short_chunks = 0 AS is_complete
FROM judged
GROUP BY export_id
