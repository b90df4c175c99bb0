-- The subscriptions of the new accounts, with profiles matched against plans(id, name).
WITH codes AS ({{code_ids}})
SELECT account_number AS id,
    coalesce((SELECT id FROM codes WHERE list_name = 'subscription_status' AND name = status), 1) AS status_id,
    coalesce(plan_id, 0) AS plan_id,
    coalesce((SELECT id FROM codes WHERE list_name = 'connection_type' AND name = connection_type), 1)
        AS connection_type_id,
    coalesce((SELECT id FROM codes WHERE list_name = 'subscription_mode' AND name = subscription_mode), 1)
        AS subscription_mode_id,
    coalesce((SELECT id FROM codes WHERE list_name = 'disconnection_mode' AND name = disconnection_mode), 1)
        AS disconnection_mode_id,
    client_name AS name, note, server_location AS server_name,
    date_entry AS registration_date, date_entry AS activation_date
FROM ({{new_accounts}})
LEFT JOIN ({{matched_profiles}}) USING (profile)
