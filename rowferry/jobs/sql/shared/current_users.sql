newest_changes AS (
    SELECT *, op = 'D' AS is_deleted FROM user_changes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_seq DESC) = 1
),
current_users AS (
    SELECT id, display_name, reputation, location, false AS is_deleted,
           NULL::BIGINT AS last_change_seq
    FROM forum_users
    WHERE id NOT IN (SELECT user_id FROM user_changes)
    UNION ALL
    SELECT user_id, if(is_deleted, NULL, display_name), if(is_deleted, NULL, reputation),
           if(is_deleted, NULL, location), is_deleted, change_seq
    FROM newest_changes
)
