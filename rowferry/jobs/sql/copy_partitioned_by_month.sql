SELECT strftime(created_at, '%Y-%m') AS load_month, count(*) AS target_rows, min(id) AS min_id,
       max(id) AS max_id, date_trunc('second', max(created_at)) AS latest_created_at
FROM forum_votes
GROUP BY load_month
