SELECT report, ord, account_number, account_name, client_name, facebook, contact_number, email
FROM (
    SELECT 'No_emails' AS report, * FROM ({{audited_clients}}) WHERE lacks_email
    UNION ALL
    SELECT 'No_phone', * FROM ({{audited_clients}}) WHERE lacks_phone
)
