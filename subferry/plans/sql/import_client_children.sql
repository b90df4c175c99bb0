SELECT account_number AS id,
    CASE WHEN regexp_full_match(email, {{email_pattern}}) THEN email ELSE 'N/A' END AS email,
    CASE WHEN length(pieces[1]) BETWEEN 6 AND 15 THEN pieces[1] END AS mobile,
    CASE WHEN length(pieces[2]) BETWEEN 6 AND 15 THEN pieces[2] END AS mobile_alt,
    facebook AS facebook_url, address, authentication_mode AS mode, account_name AS username,
    date_entry AS installation_date, address AS installation_address
FROM (SELECT *, string_split_regex(contact_number, '; |, |/') AS pieces FROM ({{new_accounts}}))
