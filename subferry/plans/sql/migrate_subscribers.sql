WITH plans AS ({{import_plans}})
SELECT subscription.id, status_id, plan_id, connection_type_id, subscription_mode_id, disconnection_mode_id,
    subscription.name, server_name, registration_date, plans.name AS plan_name, plans.price AS plan_price,
    email, mobile, mobile_alt, username, installation_address AS address
FROM ({{new_subscriptions}}) AS subscription
JOIN ({{import_client_children}}) AS children ON children.id = subscription.id
LEFT JOIN plans ON plans.id = plan_id
