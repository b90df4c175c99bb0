SELECT account_number,
    arg_max(client_name, ord) FILTER (trim(client_name, ' ') <> '') AS client_name,
    arg_max(server_location, ord) FILTER (trim(server_location, ' ') <> '') AS server_location,
    arg_max(address, ord) FILTER (trim(address, ' ') <> '') AS address,
    arg_max(facebook, ord) FILTER (trim(facebook, ' ') <> '') AS facebook,
    arg_max(contact_number, ord) FILTER (len(regexp_extract_all(contact_number, '\d')) >= 6) AS contact_number,
    arg_max(email, ord) FILTER (regexp_full_match(email, {{email_pattern}})) AS email,
    arg_max(status, ord) FILTER (trim(status, ' ') <> '') AS status,
    arg_max(profile, ord) FILTER (trim(profile, ' ') <> '') AS profile,
    count(*) AS row_count
FROM legacy_client
WHERE account_number IS NOT NULL
GROUP BY account_number
