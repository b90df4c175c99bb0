WITH reachable AS (
    SELECT account_number FROM legacy_client WHERE regexp_full_match(email, {{email_pattern}})
    UNION
    SELECT account_number FROM ({{contact_number_parts}}) WHERE regexp_full_match(piece, {{mobile_pattern}})
)
SELECT account_number, client_name, server_location, address, facebook, row_count
FROM ({{current_accounts}})
ANTI JOIN reachable USING (account_number)
