WITH compared AS (
    SELECT account_number, wide.id, ord,
        concat_ws(',',
            CASE WHEN wide.email IS DISTINCT FROM client.email THEN 'email' END,
            CASE WHEN billing_address IS DISTINCT FROM address THEN 'billing_address' END,
            CASE WHEN fb_link IS DISTINCT FROM facebook THEN 'fb_link' END,
            CASE WHEN cpnum_1 IS DISTINCT FROM contact_number THEN 'cpnum_1' END,
            CASE WHEN installation_address IS DISTINCT FROM address THEN 'installation_address' END,
            CASE WHEN name IS DISTINCT FROM client_name THEN 'name' END,
            CASE WHEN sub_mode IS DISTINCT FROM subscription_mode THEN 'sub_mode' END,
            CASE WHEN dc_mode IS DISTINCT FROM disconnection_mode THEN 'dc_mode' END,
            CASE WHEN conn_type IS DISTINCT FROM connection_type THEN 'conn_type' END,
            CASE WHEN wide.note IS DISTINCT FROM client.note THEN 'note' END,
            CASE WHEN acc_name IS DISTINCT FROM account_name THEN 'acc_name' END) AS differing
    FROM ({{wide_accounts}}) AS client
    FULL JOIN wide_subscription AS wide ON wide.id = account_number
)
SELECT coalesce(id, account_number) AS id,
    CASE WHEN compared.id IS NULL THEN 'insert' WHEN ord IS NULL THEN 'untouched'
        WHEN differing <> '' THEN 'update' ELSE 'same' END AS action,
    CASE WHEN action = 'update' THEN differing END AS changed_columns,
    ord AS source_ord
FROM compared
