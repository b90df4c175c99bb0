SELECT account_number, field, first(value ORDER BY ord) AS first_text, last(value ORDER BY ord) AS last_text,
    min(ord) AS first_ord, max(ord) AS last_ord, count(*) AS row_count
FROM legacy_client
UNPIVOT INCLUDE NULLS (
    value FOR field IN (client_name, server_location, address, contact_number, email, date_entry, status, profile))
WHERE account_number IS NOT NULL
GROUP BY account_number, field
HAVING first_text IS DISTINCT FROM last_text
