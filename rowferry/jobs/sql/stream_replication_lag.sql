WITH changes AS (
    SELECT DISTINCT change_seq, date_trunc('hour', committed_at) AS hour_start,
           greatest(epoch_us(captured_at) - epoch_us(committed_at), 0) / 1e6 AS seconds
    FROM user_changes
)
SELECT hour_start, count(*) AS changes, count(*) FILTER (seconds > 600) AS late_changes,
       avg(seconds) AS mean_lag_seconds, max(seconds) AS max_lag_seconds,
       late_changes * 20 > count(*) AS alert
FROM changes
GROUP BY hour_start
