WITH accounts AS (
    SELECT *, count(*) OVER (PARTITION BY account_number) AS source_rows
    FROM ({{screened_clients}})
    WHERE account_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY is_rejected, ord) = 1
),
compared AS (
    SELECT account_number, id, is_rejected, source_rows,
        concat_ws(',',
            CASE WHEN name IS DISTINCT FROM client_name THEN 'name' END,
            CASE WHEN stored.note IS DISTINCT FROM accounts.note THEN 'note' END,
            CASE WHEN server_name IS DISTINCT FROM server_location THEN 'server_name' END,
            CASE WHEN registration_date IS DISTINCT FROM date_entry THEN 'registration_date' END) AS differing
    FROM accounts
    FULL JOIN target_subscription AS stored ON id = account_number
)
SELECT coalesce(id, account_number) AS id,
    CASE WHEN account_number IS NULL THEN 'target_only' WHEN is_rejected THEN 'rejected'
        WHEN compared.id IS NULL THEN 'missing' WHEN differing <> '' THEN 'differs' ELSE 'equal' END AS state,
    CASE WHEN state = 'differs' THEN differing END AS differing_columns,
    coalesce(source_rows, 0) AS source_rows
FROM compared
