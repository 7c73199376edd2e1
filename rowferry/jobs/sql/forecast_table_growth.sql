WITH
-- include forum_rows
, counted AS (
    SELECT table_name, year(created_at) * 12 + month(created_at) AS x, count(*) AS y
    FROM forum_rows
    WHERE created_at IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT table_name, unnest(range(min(x), max(x) + 1)) AS x FROM counted GROUP BY table_name
),
lines AS (
    SELECT table_name, sum(y) AS present, avg(x) AS mean_x, avg(coalesce(y, 0)) AS mean_y,
           max(x) AS last_x, if(count(*) > 1, regr_slope(coalesce(y, 0), x), 0) AS slope,
           unnest(range(1, 13))::INT AS months_ahead
    FROM months LEFT JOIN counted USING (table_name, x)
    GROUP BY table_name
)
SELECT table_name, months_ahead,
       greatest(mean_y + slope * (last_x + months_ahead - mean_x), 0) AS new_rows,
       present + sum(new_rows) OVER (PARTITION BY table_name ORDER BY months_ahead) AS total_rows
FROM lines
