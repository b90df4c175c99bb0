SELECT stored.id, stored.name, server_name,
    (SELECT name FROM target_code WHERE list_name = 'subscription_status' AND id = status_id) AS status,
    (SELECT name FROM target_code WHERE list_name = 'connection_type' AND id = connection_type_id) AS connection_type,
    (SELECT name FROM target_code WHERE list_name = 'subscription_mode' AND id = subscription_mode_id)
        AS subscription_mode,
    (SELECT name FROM target_code WHERE list_name = 'disconnection_mode' AND id = disconnection_mode_id)
        AS disconnection_mode,
    target_plan.name AS plan_name, price AS plan_price, detail.email, mobile, address, target_user.id AS user_id
FROM target_subscription AS stored
LEFT JOIN target_plan ON target_plan.id = plan_id
LEFT JOIN target_detail AS detail ON detail.id = stored.id
LEFT JOIN target_user ON username = stored.id
