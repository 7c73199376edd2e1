SELECT row_number() OVER (ORDER BY reputation DESC, id)::INT AS place, id, display_name, reputation
FROM forum_users
QUALIFY place <= 10
