WITH migrated AS ({{import_client_children}}),
details AS (
    SELECT id, email, mobile, true AS migrated_now FROM migrated
    UNION ALL
    SELECT id, email, mobile, false FROM target_detail ANTI JOIN migrated USING (id)
)
SELECT id AS username,
    row_number() OVER (ORDER BY id) + (SELECT coalesce(max(id), 0) FROM target_user) AS user_id,
    email, mobile AS phone, 3::BIGINT AS role_id, migrated_now
FROM details
WHERE id NOT IN (SELECT username FROM target_user)
