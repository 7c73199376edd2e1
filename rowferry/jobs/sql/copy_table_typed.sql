SELECT * EXCLUDE (avatar, created_at), lower(hex(avatar)) AS avatar_hex, created_at FROM forum_users
