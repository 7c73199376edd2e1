-- A line starts a record if an even number of quotes comes before it.
lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no,
           len(parts) AS last_line
    FROM (SELECT file_id, string_split(content, chr(13) || chr(10)) AS parts FROM staged_files)
),
started AS (
    SELECT *, length(line) - length(replace(line, '"', '')) AS quotes,
           (sum(quotes) OVER (PARTITION BY file_id ORDER BY line_no) - quotes) % 2 = 0 AS starts
    FROM lines
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY file_id ORDER BY line_no)::INT AS record_no
    FROM started
    WHERE NOT (starts AND line_no = last_line AND line = '')
),
raw_records AS (
    SELECT file_id, record_no, string_agg(line, chr(13) || chr(10) ORDER BY line_no) AS record
    FROM numbered
    GROUP BY ALL
),
split_records AS (
    SELECT *,
           regexp_full_match(record || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS well_quoted,
           [if(f LIKE '"%', replace(substr(f, 2, length(f) - 2), '""', '"'), nullif(f, ''))
            FOR f IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM raw_records
),
typed_records AS (
    SELECT *,
           [if(regexp_full_match(f, '-?[0-9]+'), try_cast(f AS BIGINT), NULL) FOR f IN fields]
               AS integers,
           integers[1] AS id, integers[2] AS post_id, integers[3] AS user_id,
           try_cast(integers[4] AS INT) AS score,
           fields[5] AS body,
           CASE fields[6] WHEN 't' THEN true WHEN 'f' THEN false END AS is_flagged,
           try_strptime(fields[7], '%Y-%m-%d %H:%M:%S') AS moment,
           if(moment::TEXT = fields[7] AND year(moment) BETWEEN 1 AND 9999, moment, NULL)
               AS created_at
    FROM split_records
),
delivered_records AS (
    SELECT file_id, record_no, id, post_id, user_id, score, body, is_flagged, created_at, record,
           CASE
               WHEN NOT well_quoted THEN 'quoting'
               WHEN len(fields) <> 7 THEN 'field_count'
               WHEN [f IS NULL FOR f IN fields]
                    <> [id IS NULL, post_id IS NULL, user_id IS NULL, score IS NULL, body IS NULL,
                        is_flagged IS NULL, created_at IS NULL] THEN 'bad_value'
               WHEN id IS NULL OR post_id IS NULL OR created_at IS NULL THEN 'null_value'
               WHEN length(body) > 700 THEN 'too_long'
           END AS reason
    FROM typed_records
),
sound_files AS (
    SELECT file_id, export_id, file_name
    FROM staged_files
    WHERE file_id NOT IN (SELECT file_id FROM delivered_records WHERE reason IS NOT NULL)
),
sound_records AS (
    SELECT * EXCLUDE (record, reason) FROM delivered_records SEMI JOIN sound_files USING (file_id)
)
