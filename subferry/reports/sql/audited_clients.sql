-- Every client row, and whether it fails each test of the contact audit.
SELECT *,
    NOT coalesce(regexp_full_match(email, {{email_pattern}}), false) AS lacks_email,
    NOT coalesce(regexp_full_match(contact_number, {{mobile_pattern}}), false) AS lacks_phone
FROM legacy_client
