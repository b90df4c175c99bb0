WITH plans AS ({{seeded_plan_load}}),
accounts AS ({{wide_accounts}}),
date_texts AS (SELECT date_entry AS text FROM accounts)
SELECT account_number AS id, accounts.email, address AS billing_address, facebook AS fb_link, contact_number AS cpnum_1,
    coalesce(codes.id, 8) AS status_id,
    coalesce(day, TIMESTAMP '2024-01-01') AS date_created,
    coalesce(day, TIMESTAMP '2024-01-01') AS date_updated,
    coalesce(day, TIMESTAMP '2024-01-01') AS reg_date,
    address AS installation_address,
    coalesce(matched.plan_id, 1) AS plan_id, coalesce(servers.id, 1) AS server_id,
    coalesce(groupings.id, 1) AS grouping_id,
    client_name AS name, subscription_mode AS sub_mode, disconnection_mode AS dc_mode, connection_type AS conn_type,
    accounts.note, account_name AS acc_name, stored.cpnum_2
FROM accounts
LEFT JOIN ({{matched_profiles}}) AS matched USING (profile)
LEFT JOIN ({{parsed_dates}}) ON text = date_entry
LEFT JOIN ({{code_ids}}) AS codes ON list_name = 'subscription_status' AND codes.name = status
LEFT JOIN ({{seeded_server_load}}) AS servers ON location = server_location
LEFT JOIN ({{seeded_grouping_load}}) AS groupings ON groupings.name = group_name
LEFT JOIN wide_subscription AS stored ON stored.id = account_number
UNION ALL BY NAME
SELECT * EXCLUDE (password) REPLACE (
    make_timestamp(epoch_us(date_created)) AS date_created,
    make_timestamp(epoch_us(date_updated)) AS date_updated,
    make_timestamp(epoch_us(reg_date)) AS reg_date)
FROM wide_subscription
WHERE id NOT IN (SELECT account_number FROM accounts)
