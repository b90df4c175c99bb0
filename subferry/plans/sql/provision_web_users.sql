SELECT id AS username,
    row_number() OVER (ORDER BY id) + (SELECT coalesce(max(id), 0) FROM target_user) AS user_id,
    email, mobile AS phone, true AS verified, true AS needs_credential, id AS subscription_id, 3::BIGINT AS role_id
FROM target_detail
WHERE id NOT IN (SELECT username FROM target_user)
