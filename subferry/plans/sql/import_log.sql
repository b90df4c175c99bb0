SELECT ord, account_number, account_name, client_name, contains(client_name, 'ñ') AS with_enye,
    CASE WHEN length(pieces[1]) BETWEEN 6 AND 15 THEN 'true' ELSE pieces[1] END AS valid_mobile,
    CASE WHEN len(pieces) < 2 THEN 'false' WHEN length(pieces[2]) BETWEEN 6 AND 15 THEN 'true' ELSE pieces[2] END
        AS valid_mobile_alt,
    CASE WHEN regexp_full_match(email, {{email_pattern}}) THEN 'true' ELSE email END AS valid_email
FROM (SELECT *, string_split_regex(contact_number, '; |, |/') AS pieces FROM ({{screened_clients}}))
WHERE NOT is_rejected
