WITH events AS (
    SELECT id AS user_id, NULL AS change_seq, created_at AS valid_from,
           struct_pack(display_name, reputation, location) AS state
    FROM forum_users
    UNION
    SELECT user_id, change_seq, committed_at,
           if(op = 'D', NULL, struct_pack(display_name, reputation, location))
    FROM user_changes
),
effective AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM lag(state)
        OVER (PARTITION BY user_id ORDER BY change_seq NULLS FIRST)
)
SELECT user_id, (count(state) OVER history)::INT AS version_no,
       state.display_name, state.reputation, state.location, valid_from,
       lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM effective
WINDOW history AS (PARTITION BY user_id ORDER BY change_seq NULLS FIRST)
QUALIFY state IS NOT NULL
