WITH offered AS (
    SELECT login.*,
        if(regexp_full_match(detail.email, {{email_pattern}}), detail.email, login.email) AS new_email,
        CASE WHEN mobile <> '' THEN mobile ELSE phone END AS new_phone
    FROM target_user AS login
    LEFT JOIN target_detail AS detail ON detail.id = username
)
SELECT id, username, new_email AS email, new_phone AS phone,
    (new_email IS DISTINCT FROM offered.email) OR (new_phone IS DISTINCT FROM offered.phone) AS updated
FROM offered
