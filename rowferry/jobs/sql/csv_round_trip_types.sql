SELECT id, nullif(display_name, '') AS display_name, reputation, nullif(location, '') AS location,
       nullif(about_me, '') AS about_me, is_moderator, trust_level, credit, accept_rate, birth_date,
       nullif(digest_time, '') AS digest_time, nullif(account_guid, '') AS account_guid,
       lower(hex(avatar)) AS avatar_hex, date_trunc('second', created_at) AS created_at
FROM forum_users
