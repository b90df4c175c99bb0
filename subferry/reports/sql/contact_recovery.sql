SELECT *
FROM (
    SELECT ord, 'email' AS field, email AS original,
        lower([piece FOR piece IN string_split_regex(email, '[,;\s\v]')
            IF regexp_full_match(piece, {{email_pattern}})][1]) AS recovered
    FROM ({{audited_clients}})
    WHERE lacks_email
    UNION ALL
    SELECT ord, 'contact_number', contact_number,
        '0' || right([digits FOR digits IN string_split_regex(regexp_replace(contact_number, '[^\d,;/]', '', 'g'), '\D')
            IF length(digits) BETWEEN 10 AND 12][1], 10)
    FROM ({{audited_clients}})
    WHERE lacks_phone
)
WHERE recovered IS NOT NULL
