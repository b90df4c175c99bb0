SELECT ord, account_number, account_name,
    concat_ws(',',
        CASE WHEN client_name IS NULL THEN 'null_client_name' END,
        CASE WHEN date_entry IS NULL THEN 'null_date_entry' END,
        CASE WHEN contact_number IS NULL THEN 'null_contact_number' END,
        CASE WHEN email IS NULL THEN 'null_email' END,
        CASE WHEN account_number IS NULL THEN 'null_account_number' END,
        CASE WHEN bad_profile THEN 'bad_profile' END) AS reasons,
    stops_wide
FROM ({{screened_clients}})
WHERE is_rejected
