SELECT 'status_id' AS rule, id, status_id::VARCHAR AS bad_value
FROM target_subscription
WHERE NOT EXISTS (FROM target_code WHERE list_name = 'subscription_status' AND id = status_id)
UNION ALL
SELECT 'connection_type_id', id, connection_type_id::VARCHAR
FROM target_subscription
WHERE NOT EXISTS (FROM target_code WHERE list_name = 'connection_type' AND id = connection_type_id)
UNION ALL
SELECT 'subscription_mode_id', id, subscription_mode_id::VARCHAR
FROM target_subscription
WHERE NOT EXISTS (FROM target_code WHERE list_name = 'subscription_mode' AND id = subscription_mode_id)
UNION ALL
SELECT 'disconnection_mode_id', id, disconnection_mode_id::VARCHAR
FROM target_subscription
WHERE NOT EXISTS (FROM target_code WHERE list_name = 'disconnection_mode' AND id = disconnection_mode_id)
UNION ALL
SELECT 'plan_id', id, plan_id::VARCHAR FROM target_subscription WHERE NOT EXISTS (FROM target_plan WHERE id = plan_id)
UNION ALL
SELECT 'server_name', id, server_name
FROM target_subscription
WHERE NOT EXISTS (FROM target_server WHERE location = server_name)
UNION ALL
SELECT 'no_detail', id, NULL FROM target_subscription ANTI JOIN target_detail USING (id)
UNION ALL
SELECT 'no_subscription', id, NULL FROM target_detail ANTI JOIN target_subscription USING (id)
